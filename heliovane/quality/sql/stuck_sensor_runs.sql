WITH points AS (
    SELECT source_stream, dt, unnest(['temp', 'wind_speed']) AS measure,
           unnest([max(temp), max(wind_speed)]) AS stuck_value
    FROM readings
    WHERE dt IS NOT NULL
    GROUP BY source_stream, dt
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY source_stream, measure ORDER BY dt)
              - row_number() OVER (PARTITION BY source_stream, measure, stuck_value ORDER BY dt) AS run
    FROM points
    WHERE stuck_value IS NOT NULL
)
SELECT source_stream, measure, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS n_points, stuck_value
FROM runs
GROUP BY source_stream, measure, stuck_value, run
HAVING n_points >= 6 AND last_dt - first_dt >= 21600
