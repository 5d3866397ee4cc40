SELECT {{observation_columns}}, solar_potential, wind_potential
FROM {{stream_gold}}
WHERE source_stream IS NOT NULL AND dt * 1000000 <= epoch_us(landed_at)
QUALIFY row_number() OVER (PARTITION BY source_stream ORDER BY dt DESC, landed_at DESC, {{greatest_values_first}}) = 1
