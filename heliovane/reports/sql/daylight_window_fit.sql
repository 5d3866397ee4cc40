WITH sun AS (
    SELECT source_stream, obs_hour BETWEEN 7 AND 18 AS scored,
           -radians(23.44) * cos(2 * pi() * (dayofyear(obs_date) + 10) / 365) AS declination,
           cos(radians(dt % 86400 / 240 + sites.lon - 180)) > -tan(radians(sites.lat)) * tan(declination) AS sun_up
    FROM {{gold}} JOIN sites USING (source_stream)
    WHERE dt IS NOT NULL
)
SELECT source_stream, count(*) AS n_readings,
       count(*) FILTER (scored AND NOT sun_up) AS n_dark_but_scored,
       count(*) FILTER (sun_up AND NOT scored) AS n_light_but_zero,
       (n_dark_but_scored + n_light_but_zero) / n_readings AS mismatch_share
FROM sun
GROUP BY source_stream
