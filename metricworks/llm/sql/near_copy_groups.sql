WITH RECURSIVE split AS (
  SELECT doc_id,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                      'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), numbered AS (
  SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place,
         unnest(words) AS word
  FROM split
), shingles AS (
  SELECT DISTINCT doc_id,
         concat_ws(' ', word, lead(word, 1) OVER in_text, lead(word, 2) OVER in_text,
                   lead(word, 3) OVER in_text) AS shingle
  FROM numbered
  WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
  QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles
  FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
  SELECT a.doc_id, b.doc_id AS other, count(*) AS n
  FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
  GROUP BY ALL
), links AS (
  SELECT s.doc_id, s.other
  FROM shared s JOIN sizes a ON a.doc_id = s.doc_id JOIN sizes b ON b.doc_id = s.other
  WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
), reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents
  UNION
  SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id
FROM sizes
