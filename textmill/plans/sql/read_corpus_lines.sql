-- Clean corpus line table.
WITH corpus_lines AS (
    SELECT DISTINCT file_name AS doc_id, file_path, line_offset,
           regexp_replace(
               CASE WHEN line_offset = 0 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
               '\r$', '') AS line
    FROM article_lines
    WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
)
SELECT doc_id, file_path, line_offset, line FROM corpus_lines
