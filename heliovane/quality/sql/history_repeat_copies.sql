WITH files AS (
    SELECT source_stream, file_name, list(line_text ORDER BY line_no) AS content, count(*) AS n_lines
    FROM history_lines
    GROUP BY source_stream, file_name
)
SELECT source_stream, file_name, min(file_name) OVER (PARTITION BY source_stream, content) AS first_file_name, n_lines
FROM files
QUALIFY file_name <> first_file_name
