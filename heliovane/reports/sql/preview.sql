SELECT * FROM {{gold}} ORDER BY ALL NULLS LAST LIMIT 5
