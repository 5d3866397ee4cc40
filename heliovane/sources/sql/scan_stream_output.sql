SELECT * REPLACE (nullif(source_stream, '') AS source_stream)
FROM (SELECT {{observation_columns}}, {{calendar_columns}} FROM stream_readings)
