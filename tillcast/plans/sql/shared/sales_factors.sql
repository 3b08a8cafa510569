-- One row per store-week and profiled column.
SELECT *
FROM (
    SELECT store, week_end, y, lag(y, 1) OVER by_date AS lag_1, lag(y, 4) OVER by_date AS lag_4,
           lag(y, 12) OVER by_date AS lag_12, lag(y, 52) OVER by_date AS lag_52,
           (lag_1 + lag(y, 2) OVER by_date + lag(y, 3) OVER by_date + lag_4) / 4 AS rolling_mean_4w,
           store_size::DOUBLE AS store_size, temperature, fuel_price, cpi, unemployment,
           p.is_holiday::DOUBLE AS is_holiday
    FROM panel p LEFT JOIN conditions USING (store, week_end) LEFT JOIN stores USING (store)
    WINDOW by_date AS (PARTITION BY store ORDER BY week_end)
) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (store, week_end))))
