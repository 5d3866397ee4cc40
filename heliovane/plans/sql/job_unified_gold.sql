WITH stacked AS (
    SELECT {{observation_columns}}, {{calendar_columns}} FROM stream_readings
    UNION ALL BY NAME
    SELECT {{observation_columns}}, hour(make_timestamp(dt * 1000000))::INT AS obs_hour FROM readings
)
SELECT * REPLACE (nullif(source_stream, '') AS source_stream), {{score_columns}}
FROM stacked
