WITH hourly AS (
    SELECT source_stream, dt // 3600 * 3600 AS hour_start, count(*) AS n_readings,
           avg(temp) AS temp, avg(wind_speed) AS wind_speed, avg(clouds) AS clouds
    FROM readings
    WHERE dt IS NOT NULL AND temp IS NOT NULL AND wind_speed IS NOT NULL AND clouds IS NOT NULL
    GROUP BY ALL
), bridged AS (
    SELECT a, b, unnest(range(a.hour_start + 3600, b.hour_start, 3600)) AS hour_start
    FROM hourly a ASOF JOIN hourly b ON a.source_stream = b.source_stream AND a.hour_start < b.hour_start
    WHERE b.hour_start - a.hour_start <= 21600
)
FROM hourly
UNION ALL
SELECT a.source_stream, hour_start, 0, a.temp + (b.temp - a.temp) * part,
       a.wind_speed + (b.wind_speed - a.wind_speed) * part, a.clouds + (b.clouds - a.clouds) * part
FROM (SELECT *, (hour_start - a.hour_start) / (b.hour_start - a.hour_start) AS part FROM bridged)
