-- One row per id: sorted keywords and URLs, keyword lines, any-keyword flag.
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
kw AS (
    SELECT doc_id, list_sort(list(DISTINCT term)) AS keywords, count(*) AS n_keyword_lines,
           bool_or(term IN ('infantri', 'reinforc', 'brigad', 'fire')) AS has_any
    FROM postings GROUP BY doc_id
),
u AS (SELECT doc_id, list_sort(list(DISTINCT url)) AS urls FROM locations GROUP BY doc_id)
SELECT ids.doc_id, coalesce(kw.keywords, []::VARCHAR[]) AS keywords, coalesce(u.urls, []::VARCHAR[]) AS urls,
       coalesce(kw.n_keyword_lines, 0) AS n_keyword_lines, coalesce(kw.has_any, false) AS has_any
FROM ids LEFT JOIN kw USING (doc_id) LEFT JOIN u USING (doc_id)
