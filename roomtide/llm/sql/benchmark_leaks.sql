WITH texts AS (
  SELECT 'document' AS kind, doc_id AS id, text FROM documents
  UNION ALL SELECT 'item', item_id, text FROM benchmark),
words AS (SELECT kind, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS w FROM texts),
shingles AS (
  SELECT DISTINCT kind, id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, len(w) - 3)]) AS shingle
  FROM words),
items AS (SELECT id, shingle, count(*) OVER (PARTITION BY id) AS n_shingles FROM shingles WHERE kind = 'item')
SELECT d.id AS doc_id, i.id AS item_id, n_shingles, count(*) AS n_shared, count(*) / n_shingles AS containment
FROM shingles d JOIN items i USING (shingle)
WHERE d.kind = 'document'
GROUP BY d.id, i.id, n_shingles
HAVING 2 * count(*) >= n_shingles
