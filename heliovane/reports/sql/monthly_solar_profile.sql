SELECT source_stream, year(obs_date)::INT AS obs_year, obs_month,
       count(solar_potential) AS n_scores, {{mean_solar}} AS mean_solar
FROM {{gold}}
WHERE obs_hour BETWEEN 7 AND 18
GROUP BY ALL
