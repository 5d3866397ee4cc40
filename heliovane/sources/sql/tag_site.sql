SELECT source_stream, file_name, count(*) AS n_lines FROM history_lines GROUP BY ALL
