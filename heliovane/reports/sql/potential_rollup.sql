WITH by_period AS (
    SELECT *, unnest([strftime(obs_date, '%Y-%m'), strftime(obs_date, '%Y'), 'total']) AS period
    FROM {{gold}}
    WHERE dt IS NOT NULL
)
SELECT CASE grouping(g.source_stream) WHEN 0 THEN 'site' ELSE 'all' END AS scope,
       coalesce(g.source_stream, '*') AS source_stream, period,
       count(*) AS n_readings, {{mean_solar}} AS mean_solar, {{mean_wind}} AS mean_wind
FROM by_period g
GROUP BY GROUPING SETS ((g.source_stream, period), (period))
