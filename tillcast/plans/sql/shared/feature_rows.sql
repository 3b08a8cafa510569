-- The feature matrix of the train and validation windows.
WITH hidden AS (
    SELECT store, week_end, if(week_end <= '2012-01-02', 'train', 'valid') AS split,
           if(week_end <= '2012-01-02', y, NULL) AS y, is_holiday
    FROM panel
    WHERE week_end <= '2012-12-31'
)
SELECT h.*, bool_or(split = 'train') OVER (PARTITION BY store) AS has_history,
       (SELECT y FROM hidden l WHERE l.store = h.store AND l.week_end = h.week_end - 7) AS lag_1w,
       (SELECT y FROM hidden l WHERE l.store = h.store AND l.week_end = h.week_end - 28) AS lag_4w,
       (SELECT y FROM hidden l WHERE l.store = h.store AND l.week_end = h.week_end - 84) AS lag_12w,
       (SELECT y FROM hidden l WHERE l.store = h.store AND l.week_end = h.week_end - 182) AS lag_26w,
       (SELECT y FROM hidden l WHERE l.store = h.store AND l.week_end = h.week_end - 364) AS lag_52w,
       avg(y) OVER last_4 AS rolling_mean_4w, stddev_samp(y) OVER last_4 AS rolling_std_4w,
       avg(y) OVER last_12 AS rolling_mean_12w, stddev_samp(y) OVER last_12 AS rolling_std_12w,
       avg(y) OVER last_26 AS rolling_mean_26w, stddev_samp(y) OVER last_26 AS rolling_std_26w,
       month(week_end)::INT AS cal_month, quarter(week_end)::INT AS cal_quarter,
       (isodow(week_end) - 1)::INT AS day_of_week, week(week_end)::INT AS week_of_year,
       markdown1, markdown2, markdown3, markdown4, markdown5,
       markdown1 IS NOT NULL AS has_markdown_1, markdown2 IS NOT NULL AS has_markdown_2,
       markdown3 IS NOT NULL AS has_markdown_3, markdown4 IS NOT NULL AS has_markdown_4,
       markdown5 IS NOT NULL AS has_markdown_5,
       temperature, fuel_price,
       last_value(c.cpi IGNORE NULLS) OVER so_far AS cpi,
       last_value(c.unemployment IGNORE NULLS) OVER so_far AS unemployment,
       c.cpi IS NULL AND count(c.cpi) OVER so_far > 0 AS cpi_is_forward_filled,
       c.unemployment IS NULL AND count(c.unemployment) OVER so_far > 0 AS unemployment_is_forward_filled,
       dense_rank() OVER (ORDER BY store) - 1 AS store_code, store_type, store_size
FROM hidden h LEFT JOIN conditions c USING (store, week_end) LEFT JOIN stores USING (store)
WINDOW so_far AS (PARTITION BY store ORDER BY week_end),
       last_4 AS (PARTITION BY store ORDER BY week_end ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
       last_12 AS (PARTITION BY store ORDER BY week_end ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING),
       last_26 AS (PARTITION BY store ORDER BY week_end ROWS BETWEEN 26 PRECEDING AND 1 PRECEDING)
