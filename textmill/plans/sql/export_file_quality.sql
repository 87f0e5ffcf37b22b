-- Per export file: lines, malformed lines, repeated lines, distinct ids.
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
),
k AS (
    SELECT 'keywords' AS kind, src_file, count(*) AS n_lines,
           count(*) FILTER (WHERE len(f) < 2) AS n_malformed,
           count(*) - count(DISTINCT line) AS n_repeated,
           count(DISTINCT f[1]) FILTER (WHERE len(f) >= 2) AS n_ids
    FROM keyword_fields JOIN keyword_lines USING (src_file, line_no) GROUP BY src_file
),
u AS (
    SELECT 'uris' AS kind, src_file, count(*) AS n_lines,
           count(*) FILTER (WHERE len(f) < 2) AS n_malformed,
           count(*) - count(DISTINCT line) AS n_repeated,
           count(DISTINCT f[1]) FILTER (WHERE len(f) >= 2) AS n_ids
    FROM uri_fields JOIN uri_lines USING (src_file, line_no) GROUP BY src_file
)
SELECT * FROM k UNION ALL SELECT * FROM u
