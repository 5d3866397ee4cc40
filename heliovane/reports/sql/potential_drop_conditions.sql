WITH classes AS (
    SELECT source_stream, obs_date, metric,
           CASE WHEN row_number() OVER (PARTITION BY source_stream, metric ORDER BY mean_score, obs_date)
                     <= ceil(count(*) OVER (PARTITION BY source_stream, metric) / 10)
                THEN 'drop' ELSE 'other' END AS day_class
    FROM {{daily_by_metric}}
)
SELECT source_stream, metric, day_class, count(DISTINCT obs_date) AS n_days,
       avg(temp) AS mean_temp, avg(humidity) AS mean_humidity,
       avg(wind_speed) AS mean_wind_speed, avg(clouds) AS mean_clouds
FROM classes JOIN {{gold}} USING (source_stream, obs_date)
GROUP BY ALL
