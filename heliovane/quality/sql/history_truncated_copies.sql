WITH files AS (
    SELECT source_stream, file_name, regexp_extract(file_name, '_(.*)', 1) AS landing_name, count(*) AS n_lines,
           sum(strlen(line_text) + 1) AS n_bytes,
           string_agg(line_no || ' ' || line_text, chr(10) ORDER BY line_no) AS content
    FROM history_lines
    WHERE contains(file_name, '_')
    GROUP BY source_stream, file_name
), fullest AS (
    SELECT * FROM files
    QUALIFY row_number() OVER (PARTITION BY source_stream, landing_name ORDER BY n_bytes DESC, file_name DESC) = 1
)
SELECT source_stream, files.file_name, fullest.file_name AS full_file_name,
       files.n_lines, fullest.n_lines - files.n_lines AS n_missing_lines
FROM files JOIN fullest USING (source_stream, landing_name)
WHERE files.n_bytes < fullest.n_bytes AND starts_with(fullest.content, files.content)
