SELECT {{observation_columns}}
FROM readings
WHERE dt IS NOT NULL AND temp IS NOT NULL AND wind_speed IS NOT NULL AND clouds IS NOT NULL
