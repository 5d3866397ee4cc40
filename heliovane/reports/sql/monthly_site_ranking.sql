SELECT metric, obs_year, obs_month, source_stream, n_scores, mean_score,
       (rank() OVER (PARTITION BY metric, obs_year, obs_month ORDER BY mean_score DESC))::INT AS site_rank
FROM {{monthly_by_metric}}
