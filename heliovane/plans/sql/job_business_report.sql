WITH days AS {{daily}}, answers AS (
    SELECT 'hourly_solar' AS answer, source_stream, printf('%02d', obs_hour) AS period, {{mean_solar}} AS mean_score
    FROM {{gold}}
    WHERE obs_hour BETWEEN 7 AND 18
    GROUP BY source_stream, obs_hour
    UNION ALL
    SELECT 'daily_wind', source_stream, obs_date::VARCHAR, mean_wind FROM days
    UNION ALL
    SELECT 'best_solar_day', source_stream, obs_date::VARCHAR, mean_solar FROM days
    QUALIFY row_number() OVER (PARTITION BY source_stream ORDER BY mean_solar DESC NULLS LAST, obs_date) <= 3
    UNION ALL
    SELECT 'worst_wind_day', source_stream, obs_date::VARCHAR, mean_wind FROM days
    QUALIFY row_number() OVER (PARTITION BY source_stream ORDER BY mean_wind NULLS LAST, obs_date) = 1
)
SELECT * FROM answers WHERE mean_score IS NOT NULL
