SELECT source_stream, clouds, solar_potential
FROM {{gold}}
WHERE obs_hour BETWEEN 7 AND 18 AND solar_potential IS NOT NULL
