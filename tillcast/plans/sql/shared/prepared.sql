-- The model-ready train, val and test rows.
WITH weeks AS (
    SELECT store, week_end, round(sum(weekly_sales::DECIMAL(30, 6)), 2)::DOUBLE AS weekly_sales,
           coalesce(bool_or(is_holiday), false) AS is_holiday
    FROM both_sources
    GROUP BY ALL
), lagged AS (
    SELECT * REPLACE (
               last_value(temperature IGNORE NULLS) OVER by_date AS temperature,
               last_value(fuel_price IGNORE NULLS) OVER by_date AS fuel_price,
               last_value(cpi IGNORE NULLS) OVER by_date AS cpi,
               last_value(unemployment IGNORE NULLS) OVER by_date AS unemployment
           ),
           lag(weekly_sales, 1) OVER by_date AS lag_1, lag(weekly_sales, 4) OVER by_date AS lag_4,
           lag(weekly_sales, 12) OVER by_date AS lag_12, lag(weekly_sales, 52) OVER by_date AS lag_52,
           (lag_1 + lag(weekly_sales, 2) OVER by_date + lag(weekly_sales, 3) OVER by_date + lag_4) / 4
               AS rolling_mean_4w,
           if(store_type IS NULL, NULL, dense_rank() OVER (ORDER BY store_type NULLS LAST) - 1)::INT AS type_encoded
    FROM weeks LEFT JOIN conditions USING (store, week_end, is_holiday) LEFT JOIN stores USING (store)
    WINDOW by_date AS (PARTITION BY store ORDER BY week_end)
), kept AS (
    SELECT *, lag([temperature, fuel_price, cpi, unemployment], 52) OVER (PARTITION BY store ORDER BY week_end) AS old
    FROM lagged
    QUALIFY lag_52 IS NOT NULL AND coalesce(weekly_sales, 0) >= 0
), holdout AS (
    SELECT DISTINCT week_end FROM kept WHERE weekly_sales > 0 ORDER BY week_end DESC LIMIT 10
), named AS (
    SELECT *, CASE WHEN coalesce(weekly_sales, 0) = 0 THEN 'test'
                   WHEN week_end IN (SELECT week_end FROM holdout) THEN 'val'
                   ELSE 'train' END AS split
    FROM kept
)
SELECT store, week_end, split, weekly_sales, is_holiday::INT AS is_holiday, store_type, store_size,
       if(split = 'val', old[1], temperature) AS temperature, if(split = 'val', old[2], fuel_price) AS fuel_price,
       coalesce(COLUMNS('^markdown'), 0),
       if(split = 'val', old[3], cpi) AS cpi, if(split = 'val', old[4], unemployment) AS unemployment,
       lag_1, lag_4, lag_12, lag_52, rolling_mean_4w,
       year(week_end)::INT AS cal_year, month(week_end)::INT AS cal_month, week(week_end)::INT AS week_of_year,
       type_encoded
FROM named
