CASE WHEN obs_hour BETWEEN 7 AND 18 THEN round(0.8 * temp::DECIMAL(24, 8) - 0.2 * clouds, 2)::DOUBLE
     ELSE 0 END AS solar_potential,
round(10 * wind_speed::DECIMAL(24, 8), 2)::DOUBLE AS wind_potential
