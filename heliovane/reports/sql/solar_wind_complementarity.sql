SELECT source_stream, count(*) AS n_days, avg(d.mean_solar) AS mean_solar, avg(d.mean_wind) AS mean_wind,
       CASE WHEN count(DISTINCT d.mean_solar) > 1 AND count(DISTINCT d.mean_wind) > 1
            THEN corr(d.mean_solar, d.mean_wind) END AS correlation
FROM {{daily}} d
WHERE d.mean_solar IS NOT NULL AND d.mean_wind IS NOT NULL
GROUP BY source_stream
