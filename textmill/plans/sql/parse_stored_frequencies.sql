-- Stored frequencies: exactly two word fields; the line with the greatest number wins.
WITH fields AS (
    SELECT line_no, src_file,
           CASE WHEN line = '' OR regexp_matches(line, '^[^A-Za-z0-9_'']+[A-Za-z0-9_'']')
                THEN list_prepend('', regexp_extract_all(line, '[A-Za-z0-9_'']+'))
                ELSE regexp_extract_all(line, '[A-Za-z0-9_'']+') END AS f
    FROM stored_frequencies
),
counted AS (SELECT f[1] AS term, CAST(f[2] AS BIGINT) AS df, line_no, src_file FROM fields WHERE len(f) = 2)
SELECT term, arg_max(df, (line_no, src_file)) AS df FROM counted GROUP BY term
