SELECT source_stream, metric, side,
       (row_number() OVER (
           PARTITION BY source_stream, metric, side
           ORDER BY CASE side WHEN 'best' THEN -mean_score ELSE mean_score END, obs_date
       ))::INT AS day_rank,
       obs_date, mean_score
FROM (SELECT *, unnest(['best', 'worst']) AS side FROM {{daily_by_metric}})
QUALIFY day_rank <= 3
