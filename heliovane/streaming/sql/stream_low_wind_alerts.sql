WITH thresholds AS (
    SELECT source_stream, list_sort(list(wind_potential))[(count(*) + 9) // 10] AS wind_threshold
    FROM {{gold}}
    WHERE wind_speed IS NOT NULL
    GROUP BY source_stream
)
SELECT source_stream, dt, wind_potential, wind_threshold
FROM {{stream_gold}} JOIN thresholds USING (source_stream)
WHERE dt IS NOT NULL AND wind_potential < wind_threshold
