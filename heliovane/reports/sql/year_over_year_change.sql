WITH months AS {{monthly_by_metric}}
SELECT m.source_stream, m.metric, m.obs_year, m.obs_month, m.mean_score,
       p.mean_score AS prior_mean, m.mean_score - p.mean_score AS score_change
FROM months m
LEFT JOIN months p
  ON (p.source_stream, p.metric, p.obs_year + 1, p.obs_month) = (m.source_stream, m.metric, m.obs_year, m.obs_month)
