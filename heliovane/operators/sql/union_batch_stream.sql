SELECT {{observation_columns}}, {{calendar_columns}} FROM stream_readings
UNION ALL BY NAME
SELECT * FROM readings
