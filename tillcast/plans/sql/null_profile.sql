WITH counts AS (
    SELECT 'dept_sales' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM sales
    UNION ALL BY NAME SELECT 'dept_requests' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM dept_requests
    UNION ALL BY NAME SELECT 'store_conditions' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM feed
    UNION ALL BY NAME SELECT 'stores' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM stores
)
SELECT table_name, column_name, n_rows - n_filled AS n_null, 100 * n_null / n_rows AS null_percent
FROM counts UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, n_rows))))
WHERE n_filled < n_rows
