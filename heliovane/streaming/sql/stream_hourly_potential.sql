WITH timed AS (
    SELECT *, dt // 3600 * 3600 AS hour_start, epoch_us(landed_at) < (hour_start + 10800) * 1000000 AS on_time
    FROM {{stream_gold}}
    WHERE dt IS NOT NULL AND source_stream IS NOT NULL
)
SELECT source_stream, hour_start, count(*) FILTER (on_time) AS n_on_time, count(*) FILTER (NOT on_time) AS n_late,
       avg(solar_potential) FILTER (on_time) AS mean_solar, avg(wind_potential) FILTER (on_time) AS mean_wind
FROM timed
GROUP BY source_stream, hour_start
