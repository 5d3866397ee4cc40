WITH daily AS (
    SELECT source_stream, obs_date, {{mean_wind}} AS wind
    FROM {{gold}}
    WHERE dt IS NOT NULL AND wind_speed BETWEEN 0 AND 120 AND source_stream IN (SELECT source_stream FROM sites)
    GROUP BY ALL
),
measured AS (SELECT source_stream, count(*) AS n_days, avg(wind) AS measured_wind FROM daily GROUP BY ALL),
fits AS (
    SELECT near.source_stream, near.other AS reference_site, count(*) AS n_shared,
           regr_intercept(own.wind, theirs.wind) AS intercept, regr_slope(own.wind, theirs.wind) AS slope
    FROM {{site_distances}} near
    JOIN daily own ON own.source_stream = near.source_stream
    JOIN daily theirs ON theirs.source_stream = near.other AND theirs.obs_date = own.obs_date
    WHERE metres <= 100000
    GROUP BY ALL
    HAVING count(*) >= 30 AND min(theirs.wind) < max(theirs.wind)
),
chosen AS (
    SELECT fits.source_stream, reference_site, n_shared, intercept + slope * theirs.measured_wind AS long_term_wind
    FROM fits
    JOIN measured own ON own.source_stream = fits.source_stream
    JOIN measured theirs ON theirs.source_stream = reference_site AND theirs.n_days > own.n_days
    QUALIFY row_number() OVER (PARTITION BY fits.source_stream ORDER BY theirs.n_days DESC, reference_site) = 1
)
SELECT * FROM measured LEFT JOIN chosen USING (source_stream)
