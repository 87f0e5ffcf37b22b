-- Ids with keywords but no URL line.
WITH keyword_fields AS (
    SELECT src_file, line_no,
           CASE WHEN line = '' OR regexp_matches(line, '^[^A-Za-z0-9_'']+[A-Za-z0-9_'']')
                THEN list_prepend('', regexp_extract_all(line, '[A-Za-z0-9_'']+'))
                ELSE regexp_extract_all(line, '[A-Za-z0-9_'']+') END AS f
    FROM keyword_lines
),
postings AS (
    SELECT src_file, line_no, f[1] AS doc_id, f[2] AS term FROM keyword_fields WHERE len(f) >= 2
),
uri_fields AS (
    SELECT src_file, line_no,
           CASE WHEN line = '' OR regexp_matches(line, '^[ \t\r\n\x0B\f]+[^ \t\r\n\x0B\f]')
                THEN list_prepend('', regexp_extract_all(line, '[^ \t\r\n\x0B\f]+'))
                ELSE regexp_extract_all(line, '[^ \t\r\n\x0B\f]+') END AS f
    FROM uri_lines
),
locations AS (
    SELECT src_file, line_no, f[1] AS doc_id, f[2] AS url FROM uri_fields WHERE len(f) >= 2
)
SELECT doc_id, count(DISTINCT term) AS n_keywords FROM postings
WHERE doc_id NOT IN (SELECT doc_id FROM locations)
GROUP BY doc_id
