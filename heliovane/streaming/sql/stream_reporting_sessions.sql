WITH flagged AS (
    SELECT source_stream, dt, coalesce(dt - lag(dt) OVER (PARTITION BY source_stream ORDER BY dt) > 3600, true) AS opens
    FROM stream_readings
    WHERE dt IS NOT NULL AND source_stream IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY source_stream ORDER BY dt) AS session_no FROM flagged
)
SELECT source_stream, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS n_readings
FROM numbered
GROUP BY source_stream, session_no
