-- One-row health report of the raw line table.
WITH lines AS (
    SELECT file_path, line_offset, any_value(file_name) AS file_name, any_value(line) AS line,
           min(modified_at) AS modified_at, min(arrived_at) AS arrived_at
    FROM article_lines GROUP BY file_path, line_offset
),
files AS (
    SELECT file_path, any_value(file_name) AS file_name, min(modified_at) AS modified_at,
           min(arrived_at) AS arrived_at
    FROM lines GROUP BY file_path
)
SELECT (SELECT count(*) FROM article_lines) AS n_rows,
       (SELECT count(*) FROM article_lines) - (SELECT count(*) FROM lines) AS n_repeated,
       (SELECT count(*) FROM files) AS n_files,
       (SELECT count(*) FROM files WHERE starts_with(file_name, '_') OR starts_with(file_name, '.')) AS n_hidden_files,
       (SELECT count(*) FROM lines WHERE line_offset = 0 AND starts_with(line, chr(65279))) AS n_bom_lines,
       (SELECT count(*) FROM lines WHERE ends_with(line, chr(13))) AS n_cr_lines,
       (SELECT count(*) FROM lines WHERE regexp_full_match(line, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}\x{1C}-\x{1F}]*')) AS n_blank_lines,
       (SELECT count(*) FROM files WHERE modified_at < arrived_at - INTERVAL 24 HOURS) AS n_late_files,
       (SELECT count(*) FROM files WHERE modified_at IS NULL) AS n_unknown_mtime
