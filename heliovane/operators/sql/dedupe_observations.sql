SELECT {{observation_columns}}, count(*) OVER (PARTITION BY source_stream, dt) AS n_copies
FROM readings
WHERE dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_stream, dt ORDER BY {{greatest_values_first}}) = 1
