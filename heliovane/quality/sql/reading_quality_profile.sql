WITH conflicts AS (
    SELECT source_stream, dt FROM (SELECT DISTINCT * FROM readings) GROUP BY ALL HAVING count(dt) > 1
)
SELECT r.source_stream, count(*) AS n_rows,
       n_rows - count(r.dt) AS n_null_dt,
       n_rows - count(temp) AS n_null_temp,
       n_rows - count(humidity) AS n_null_humidity,
       n_rows - count(wind_speed) AS n_null_wind_speed,
       n_rows - count(clouds) AS n_null_clouds,
       count(*) FILTER (
           temp NOT BETWEEN -90 AND 60 OR humidity NOT BETWEEN 0 AND 100
           OR wind_speed NOT BETWEEN 0 AND 120 OR clouds NOT BETWEEN 0 AND 100
       ) AS n_impossible,
       count(r.dt) - count(DISTINCT r.dt) AS n_surplus,
       count(DISTINCT c.dt) AS n_conflicting
FROM readings r
LEFT JOIN conflicts c ON c.source_stream = r.source_stream AND c.dt = r.dt
GROUP BY r.source_stream
