WITH RECURSIVE texts AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS w
  FROM documents),
words AS (SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM texts),
shingles AS (
  SELECT DISTINCT doc_id,
    concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward, lead(word, 3) OVER onward) AS shingle
  FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY i)
  QUALIFY row_number() OVER onward <= greatest(n - 3, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
  FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
  SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * common >= 80 * (a.n + b.n - common)),
reach(doc_id, reached) AS (
  SELECT doc_id, doc_id FROM documents
  UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
