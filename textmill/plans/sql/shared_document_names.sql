-- Base names shared by files in different folders.
WITH visible AS (
    SELECT DISTINCT file_name, file_path, line_offset FROM article_lines
    WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
)
SELECT file_name, count(DISTINCT file_path) AS n_paths, list_sort(list(DISTINCT file_path)) AS paths,
       count(*) AS n_lines
FROM visible GROUP BY file_name HAVING count(DISTINCT file_path) >= 2
