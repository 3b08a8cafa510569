WITH all_rows AS (
    SELECT 'dept_sales' AS table_name, * FROM sales
    UNION ALL BY NAME SELECT 'dept_requests' AS table_name, * FROM dept_requests
    UNION ALL BY NAME SELECT 'store_conditions' AS table_name, * FROM feed
    UNION ALL BY NAME SELECT 'stores' AS table_name, * FROM stores
), counts AS (
    SELECT table_name, count(*) AS n_rows,
           count(*) - count(store) AS null_store,
           if(table_name LIKE 'dept%', count(*) - count(dept), NULL) AS null_dept,
           if(table_name <> 'stores', count(*) - count(week_end), NULL) AS null_week_end,
           if(table_name <> 'stores', count(*) - count(is_holiday), NULL) AS null_is_holiday,
           if(table_name = 'dept_sales', count(*) - count(weekly_sales), NULL) AS null_weekly_sales,
           if(table_name = 'store_conditions', count(*) - count(temperature), NULL) AS null_temperature,
           if(table_name = 'store_conditions', count(*) - count(fuel_price), NULL) AS null_fuel_price,
           if(table_name = 'stores', count(*) - count(store_type), NULL) AS null_store_type,
           if(table_name = 'stores', count(*) - count(store_size), NULL) AS null_store_size,
           count(*) - count(DISTINCT (store, dept, week_end)) AS repeated_key,
           if(table_name <> 'stores', count(*) FILTER (store NOT IN (SELECT store FROM stores)), NULL) AS unknown_store,
           if(table_name <> 'stores', count(*) FILTER (isodow(week_end) <> 5), NULL) AS not_friday
    FROM all_rows
    GROUP BY table_name
)
SELECT table_name, check_name, n_rows, n_bad, n_bad = 0 AS passed
FROM counts UNPIVOT (n_bad FOR check_name IN (COLUMNS(* EXCLUDE (table_name, n_rows))))
