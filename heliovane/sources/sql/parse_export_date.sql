SELECT obs_date, count(*) AS n_rows FROM {{gold}} GROUP BY obs_date
