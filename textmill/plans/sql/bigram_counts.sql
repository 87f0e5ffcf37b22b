-- Adjacent non-empty word-token pairs within a line.
WITH corpus_lines AS (
    SELECT DISTINCT file_name AS doc_id, file_path, line_offset,
           regexp_replace(
               CASE WHEN line_offset = 0 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
               '\r$', '') AS line
    FROM article_lines
    WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
),
toks AS (SELECT doc_id, regexp_extract_all(line, '[A-Za-z0-9_'']+') AS t FROM corpus_lines),
pairs AS (SELECT doc_id, t[i] AS first, t[i + 1] AS second FROM toks, range(1, len(t)) AS r(i))
SELECT first, second, count(*) AS n, count(DISTINCT doc_id) AS n_docs FROM pairs GROUP BY first, second
