(
SELECT source_stream, dt, round(max(wind_potential) * 100) AS hundredths
FROM {{gold}}
WHERE dt IS NOT NULL AND wind_speed IS NOT NULL
GROUP BY source_stream, dt
)
