list_transform(fields, lambda field:
    CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(field AS DOUBLE) END
) AS numbers,
TRY_CAST(trunc(numbers[1]) AS BIGINT) AS dt,
numbers[2] AS lat,
numbers[3] AS lon,
numbers[4] AS temp,
TRY_CAST(trunc(numbers[5]) AS INT) AS humidity,
numbers[6] AS wind_speed,
TRY_CAST(trunc(numbers[7]) AS INT) AS clouds
