WITH scores AS (
    SELECT *, unnest(['solar', 'wind']) AS metric,
           unnest([CASE WHEN obs_hour BETWEEN 7 AND 18 THEN solar_potential END, wind_potential]) AS score
    FROM {{gold}}
), pairs AS (
    SELECT source_stream, metric, score, unnest(['temp', 'humidity', 'wind_speed', 'clouds']) AS measure,
           unnest([temp, humidity, wind_speed, clouds]) AS measured
    FROM scores
)
SELECT source_stream, metric, measure, count(score + measured) AS n_pairs,
       CASE WHEN count(DISTINCT score) FILTER (measured IS NOT NULL) > 1
             AND count(DISTINCT measured) FILTER (score IS NOT NULL) > 1
            THEN corr(score, measured) END AS correlation
FROM pairs
GROUP BY ALL
