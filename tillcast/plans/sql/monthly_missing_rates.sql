SELECT strftime(week_end, '%Y-%m') AS year_month, column_name, count(*) AS n_rows, n_rows - count(v) AS n_null,
       n_null / n_rows AS missing_rate, count(v) / n_rows AS available_rate
FROM sparse_values
GROUP BY year_month, column_name
