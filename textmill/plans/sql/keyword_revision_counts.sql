-- Per keyword: distinct ids and lines.
WITH keyword_fields AS (
    SELECT src_file, line_no,
           CASE WHEN line = '' OR regexp_matches(line, '^[^A-Za-z0-9_'']+[A-Za-z0-9_'']')
                THEN list_prepend('', regexp_extract_all(line, '[A-Za-z0-9_'']+'))
                ELSE regexp_extract_all(line, '[A-Za-z0-9_'']+') END AS f
    FROM keyword_lines
),
postings AS (
    SELECT src_file, line_no, f[1] AS doc_id, f[2] AS term FROM keyword_fields WHERE len(f) >= 2
)
SELECT term, count(DISTINCT doc_id) AS n_ids, count(*) AS n_lines FROM postings GROUP BY term
