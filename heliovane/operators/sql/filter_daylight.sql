SELECT * FROM {{gold}} WHERE obs_hour BETWEEN 7 AND 18
