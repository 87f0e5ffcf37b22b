-- Ids with two or more distinct URLs.
WITH uri_fields AS (
    SELECT src_file, line_no,
           CASE WHEN line = '' OR regexp_matches(line, '^[ \t\r\n\x0B\f]+[^ \t\r\n\x0B\f]')
                THEN list_prepend('', regexp_extract_all(line, '[^ \t\r\n\x0B\f]+'))
                ELSE regexp_extract_all(line, '[^ \t\r\n\x0B\f]+') END AS f
    FROM uri_lines
),
locations AS (
    SELECT src_file, line_no, f[1] AS doc_id, f[2] AS url FROM uri_fields WHERE len(f) >= 2
)
SELECT doc_id, count(DISTINCT url) AS n_urls, list_sort(list(DISTINCT url)) AS urls, max(url) AS chosen
FROM locations GROUP BY doc_id HAVING count(DISTINCT url) >= 2
