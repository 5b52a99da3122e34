WITH texts AS (
  SELECT doc_id, nullif(lower(source), '') AS host, coalesce(text, '') AS t,
    regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS w,
    [line FOR line IN string_split(t, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
  FROM documents),
words AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM texts),
windows AS (
  SELECT doc_id, i, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS three
  FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY i)),
twins AS (SELECT doc_id, i FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
repeats AS (
  SELECT doc_id, count(DISTINCT i) AS n FROM (SELECT doc_id, unnest([i, i + 1, i + 2]) AS i FROM twins) GROUP BY doc_id),
measured AS (
  SELECT doc_id, len(w) AS n_words, length(regexp_replace(t, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, host
  FROM texts LEFT JOIN repeats USING (doc_id)),
hosts AS (SELECT host, count(*) AS n, avg(base_failed::INT) AS rate FROM measured WHERE host IS NOT NULL GROUP BY host),
prior AS (
  SELECT avg(rate) AS mean, (var_pop(rate) / (mean * (1 - mean)) - avg(1 / n)) / (1 - avg(1 / n)) AS correlation,
    if(isfinite(correlation) AND correlation > 0, least(greatest(1 / correlation - 1, 2), 1000), 1000) AS weight
  FROM hosts),
verdicts AS (SELECT host, (rate * n + mean * weight) / (n + weight) AS host_failure_rate FROM hosts, prior)
SELECT measured.* EXCLUDE (host), NOT base_failed AND NOT coalesce(host_failure_rate > 0.5, false) AS kept,
  host, host_failure_rate, coalesce(host_failure_rate > 0.5, false) AS host_failed
FROM measured LEFT JOIN verdicts USING (host)
