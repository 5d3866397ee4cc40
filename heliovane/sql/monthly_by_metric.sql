(
SELECT source_stream, metric, year(obs_date)::INT AS obs_year, obs_month,
       count(*) AS n_scores, sum(round(score * 100)) / (100 * count(*)) AS mean_score
FROM (SELECT *, unnest(['solar', 'wind']) AS metric, unnest([solar_potential, wind_potential]) AS score FROM {{gold}})
WHERE dt IS NOT NULL AND score IS NOT NULL
GROUP BY ALL
)
