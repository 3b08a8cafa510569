SELECT week_end, column_name, count(*) AS n_rows, count(*) - count(v) AS n_null FROM sparse_values GROUP BY ALL
