CASE WHEN json_type(fields[1]) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(fields[1] AS BIGINT) END AS dt,
CASE WHEN json_type(fields[2]) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(fields[2] AS DOUBLE) END AS lat,
CASE WHEN json_type(fields[3]) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(fields[3] AS DOUBLE) END AS lon,
CASE WHEN json_type(fields[4]) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(fields[4] AS DOUBLE) END AS temp,
CASE WHEN json_type(fields[5]) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(fields[5] AS INT) END AS humidity,
CASE WHEN json_type(fields[6]) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(fields[6] AS DOUBLE) END AS wind_speed,
CASE WHEN json_type(fields[7]) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(fields[7] AS INT) END AS clouds,
CASE WHEN json_type(fields[8]) = 'VARCHAR' THEN json_extract_string(fields[8], '$') END AS source_stream
