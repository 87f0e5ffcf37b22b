-- Word tokens with their position in the line.
WITH corpus_lines AS (
    SELECT DISTINCT file_name AS doc_id, file_path, line_offset,
           regexp_replace(
               CASE WHEN line_offset = 0 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
               '\r$', '') AS line
    FROM article_lines
    WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
),
toks AS (
    SELECT doc_id, file_path, line_offset,
           CASE WHEN line = '' OR regexp_matches(line, '^[^A-Za-z0-9_'']+[A-Za-z0-9_'']')
                THEN list_prepend('', regexp_extract_all(line, '[A-Za-z0-9_'']+'))
                ELSE regexp_extract_all(line, '[A-Za-z0-9_'']+') END AS t
    FROM corpus_lines
)
SELECT doc_id, file_path, line_offset, CAST(i - 1 AS INTEGER) AS pos, t[i] AS token
FROM toks, range(1, len(t) + 1) AS r(i)
