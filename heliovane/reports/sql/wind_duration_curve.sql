SELECT source_stream, score_level,
       count(*) FILTER (wind_potential >= score_level) AS n_at_least, n_at_least / count(*) AS share_at_least
FROM (SELECT *, unnest(range(0, 251, 10))::INT AS score_level FROM {{gold}} WHERE wind_speed IS NOT NULL)
GROUP BY source_stream, score_level
