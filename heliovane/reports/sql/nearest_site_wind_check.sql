WITH days AS (
    SELECT * FROM {{daily}} WHERE mean_wind IS NOT NULL
), closest AS (
    SELECT source_stream, other AS neighbour, round(metres)::BIGINT AS distance_m
    FROM {{site_distances}}
    WHERE source_stream IN (SELECT source_stream FROM days) AND other IN (SELECT source_stream FROM days)
    QUALIFY row_number() OVER (PARTITION BY source_stream ORDER BY distance_m, neighbour) = 1
)
SELECT n.source_stream, neighbour, distance_m, count(theirs.mean_wind) AS n_days,
       avg(own.mean_wind - theirs.mean_wind) AS mean_difference,
       CASE WHEN count(DISTINCT own.mean_wind) FILTER (theirs.mean_wind IS NOT NULL) > 1
             AND count(DISTINCT theirs.mean_wind) > 1
            THEN corr(own.mean_wind, theirs.mean_wind) END AS correlation
FROM closest n
JOIN days own ON own.source_stream = n.source_stream
LEFT JOIN days theirs ON theirs.source_stream = neighbour AND theirs.obs_date = own.obs_date
GROUP BY ALL
