WITH extended AS (
    SELECT store, week_end, y
    FROM panel FULL JOIN (SELECT DISTINCT store, week_end FROM dept_requests) USING (store, week_end)
)
SELECT store, week_end, floor((week_end - (SELECT max(week_end) FROM panel)) / 7)::INT AS horizon,
       store IN (SELECT store FROM panel) AS has_history,
       (SELECT y FROM panel l WHERE l.store = x.store AND l.week_end = x.week_end - 7) AS lag_1w,
       (SELECT y FROM panel l WHERE l.store = x.store AND l.week_end = x.week_end - 28) AS lag_4w,
       (SELECT y FROM panel l WHERE l.store = x.store AND l.week_end = x.week_end - 84) AS lag_12w,
       (SELECT y FROM panel l WHERE l.store = x.store AND l.week_end = x.week_end - 182) AS lag_26w,
       (SELECT y FROM panel l WHERE l.store = x.store AND l.week_end = x.week_end - 364) AS lag_52w,
       avg(y) OVER last_4 AS rolling_mean_4w, stddev_samp(y) OVER last_4 AS rolling_std_4w,
       avg(y) OVER last_12 AS rolling_mean_12w, stddev_samp(y) OVER last_12 AS rolling_std_12w,
       avg(y) OVER last_26 AS rolling_mean_26w, stddev_samp(y) OVER last_26 AS rolling_std_26w,
       temperature, fuel_price,
       last_value(c.cpi IGNORE NULLS) OVER so_far AS cpi,
       last_value(c.unemployment IGNORE NULLS) OVER so_far AS unemployment,
       c.cpi IS NULL AND count(c.cpi) OVER so_far > 0 AS cpi_is_forward_filled,
       c.unemployment IS NULL AND count(c.unemployment) OVER so_far > 0 AS unemployment_is_forward_filled
FROM extended x LEFT JOIN conditions c USING (store, week_end)
WINDOW so_far AS (PARTITION BY store ORDER BY week_end),
       last_4 AS (PARTITION BY store ORDER BY week_end ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
       last_12 AS (PARTITION BY store ORDER BY week_end ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING),
       last_26 AS (PARTITION BY store ORDER BY week_end ROWS BETWEEN 26 PRECEDING AND 1 PRECEDING)
QUALIFY y IS NULL
