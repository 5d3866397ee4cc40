SELECT count(*) AS n_rows, 14 AS n_columns FROM readings
