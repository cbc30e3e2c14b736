WITH split AS (
  SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> ''
), lines AS (
  SELECT doc_id, generate_subscripts(parts, 1) AS number, unnest(parts) AS line FROM split
), filled AS (
  SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
  FROM lines WHERE content <> ''
), windows AS (
  SELECT doc_id, number AS first_line, lead(number, 2) OVER in_text AS last_line,
         [content, lead(content, 1) OVER in_text, lead(content, 2) OVER in_text] AS contents
  FROM filled
  WINDOW in_text AS (PARTITION BY doc_id ORDER BY number)
  QUALIFY last_line IS NOT NULL
), later AS (
  SELECT * FROM windows
  QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1
), marked AS (
  SELECT *, EXISTS (SELECT 1 FROM later WHERE later.doc_id = lines.doc_id
                    AND lines.number BETWEEN first_line AND last_line) AS goes
  FROM lines
)
SELECT doc_id,
       coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '') AS text,
       count(number) AS n_lines, count(number) FILTER (goes) AS n_removed
FROM (SELECT doc_id FROM documents) LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
