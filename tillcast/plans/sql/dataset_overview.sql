WITH all_rows AS (
    SELECT 'dept_sales' AS table_name, 6 AS n_columns, * FROM sales
    UNION ALL BY NAME SELECT 'dept_requests' AS table_name, 4 AS n_columns, * FROM dept_requests
    UNION ALL BY NAME SELECT 'store_conditions' AS table_name, 12 AS n_columns, * FROM feed
    UNION ALL BY NAME SELECT 'stores' AS table_name, 3 AS n_columns, * FROM stores
)
SELECT table_name, count(*) AS n_rows, n_columns, count(DISTINCT store) AS n_stores, min(week_end) AS first_week,
       max(week_end) AS last_week, count(*) - count(DISTINCT all_rows) AS n_duplicates
FROM all_rows
GROUP BY table_name, n_columns
