SELECT {{observation_columns}}, file_name, line_no
FROM {{refined_history}}
WHERE dt IS NOT NULL AND temp IS NOT NULL AND wind_speed IS NOT NULL AND clouds IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_stream, dt ORDER BY file_name DESC, line_no DESC) = 1
