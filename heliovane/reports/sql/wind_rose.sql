WITH vectors AS (
    SELECT source_stream, list_transform(
        CASE WHEN json_type(payload, '$.current') = 'OBJECT'
             THEN json_extract_string(payload, ['$.current.wind_speed', '$.current.wind_deg'])
             ELSE json_extract_string(payload, ['$.wind.speed', '$.wind.deg']) END,
        lambda field: CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                           THEN TRY_CAST(field AS DOUBLE) END
    ) AS numbers, numbers[1] AS speed, numbers[2] AS direction
    FROM (SELECT source_stream, json_extract(document, '$._airbyte_data') AS payload FROM {{history_documents}})
),
used AS (
    SELECT source_stream, speed, round(direction / 30) * 30 % 360 AS own_sector
    FROM vectors
    WHERE speed > 0 AND speed <= 120 AND direction BETWEEN 0 AND 360
)
SELECT source_stream, sector::INT AS sector,
       count(*) FILTER (own_sector = sector) AS n_readings,
       count(*) FILTER (own_sector = sector) / count(*) AS reading_share,
       avg(speed) FILTER (own_sector = sector) AS mean_speed,
       coalesce(sum(pow(speed, 3)) FILTER (own_sector = sector), 0) / sum(pow(speed, 3)) AS energy_share
FROM used, range(0, 360, 30) sectors(sector)
GROUP BY ALL
