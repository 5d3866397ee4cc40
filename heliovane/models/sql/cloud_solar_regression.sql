SELECT source_stream, count(*) AS n_readings,
       regr_slope(solar_potential, clouds) AS slope, regr_intercept(solar_potential, clouds) AS intercept,
       CASE WHEN count(DISTINCT solar_potential) > 1 THEN regr_r2(solar_potential, clouds) END AS r_squared
FROM {{gold}}
WHERE obs_hour BETWEEN 7 AND 18 AND temp BETWEEN -90 AND 60 AND clouds BETWEEN 0 AND 100
GROUP BY source_stream
HAVING count(DISTINCT clouds) > 1
