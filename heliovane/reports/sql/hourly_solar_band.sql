SELECT source_stream, obs_hour, count(*) AS n_scores, {{mean_solar}} AS mean_solar,
       mean_solar - 1.96 * stddev_samp(solar_potential) / sqrt(n_scores) AS band_low,
       mean_solar + 1.96 * stddev_samp(solar_potential) / sqrt(n_scores) AS band_high
FROM {{gold}}
WHERE obs_hour BETWEEN 7 AND 18 AND solar_potential IS NOT NULL
GROUP BY source_stream, obs_hour
