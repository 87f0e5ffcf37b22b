-- Per URL host: ids, ids with any keyword, ids with all four.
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
ids AS (SELECT doc_id FROM postings UNION SELECT doc_id FROM locations),
hits AS (
    SELECT doc_id,
           count(DISTINCT term) FILTER (WHERE term IN ('infantri', 'reinforc', 'brigad', 'fire')) AS n,
           bool_or(term = 'reinforc') AS has_reinforc
    FROM postings GROUP BY doc_id
),
urls AS (SELECT doc_id, max(url) AS url FROM locations GROUP BY doc_id),
per_id AS (
    SELECT urls.url, coalesce(hits.n, 0) AS n FROM urls LEFT JOIN hits USING (doc_id)
)
SELECT CASE WHEN contains(url, '//') THEN regexp_extract(url, '//([^/]*)', 1) ELSE url END AS host,
       count(*) AS n_ids, count(*) FILTER (WHERE n >= 1) AS n_any, count(*) FILTER (WHERE n = 4) AS n_all
FROM per_id GROUP BY 1
