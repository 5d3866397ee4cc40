WITH seconds AS (
    SELECT source_stream, dt, bool_or(landed_at IS NULL) AS in_batch, bool_or(landed_at IS NOT NULL) AS in_stream,
           count(DISTINCT [lat, lon, temp, humidity, wind_speed, clouds]) AS n_versions
    FROM (FROM readings UNION ALL BY NAME FROM stream_readings)
    WHERE dt IS NOT NULL AND source_stream IS NOT NULL
    GROUP BY source_stream, dt
)
SELECT source_stream, make_timestamp(dt * 1000000)::DATE AS obs_date,
       count(*) FILTER (NOT in_stream) AS n_batch_only,
       count(*) FILTER (NOT in_batch) AS n_stream_only,
       count(*) FILTER (in_batch AND in_stream AND n_versions = 1) AS n_matching,
       count(*) FILTER (in_batch AND in_stream AND n_versions > 1) AS n_conflicting
FROM seconds
GROUP BY source_stream, obs_date
HAVING bool_or(in_stream)
