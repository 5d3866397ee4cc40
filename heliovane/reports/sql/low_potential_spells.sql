WITH days AS (
    SELECT * FROM {{daily}} WHERE mean_solar IS NOT NULL AND mean_wind IS NOT NULL
), medians AS (
    SELECT source_stream,
           list_sort(list(mean_solar))[(count(*) + 1) // 2] AS median_solar,
           list_sort(list(mean_wind))[(count(*) + 1) // 2] AS median_wind
    FROM days
    GROUP BY source_stream
), low_days AS (
    SELECT source_stream, obs_date,
           obs_date - (row_number() OVER (PARTITION BY source_stream ORDER BY obs_date))::INT AS spell
    FROM days JOIN medians USING (source_stream)
    WHERE mean_solar < median_solar AND mean_wind < median_wind
)
SELECT source_stream, min(obs_date) AS first_date, max(obs_date) AS last_date, count(*)::INT AS n_days
FROM low_days
GROUP BY source_stream, spell
HAVING count(*) >= 3
