SELECT store, dept, week_end, y,
       (SELECT y FROM cells l WHERE l.store = c.store AND l.dept = c.dept AND l.week_end = c.week_end - 7) AS lag_1w,
       (SELECT y FROM cells l WHERE l.store = c.store AND l.dept = c.dept AND l.week_end = c.week_end - 28) AS lag_4w,
       (SELECT y FROM cells l WHERE l.store = c.store AND l.dept = c.dept AND l.week_end = c.week_end - 84) AS lag_12w,
       (SELECT y FROM cells l WHERE l.store = c.store AND l.dept = c.dept AND l.week_end = c.week_end - 182) AS lag_26w,
       (SELECT y FROM cells l WHERE l.store = c.store AND l.dept = c.dept AND l.week_end = c.week_end - 364) AS lag_52w,
       avg(y) OVER last_4 AS rolling_mean_4w, stddev_samp(y) OVER last_4 AS rolling_std_4w,
       avg(y) OVER last_12 AS rolling_mean_12w, stddev_samp(y) OVER last_12 AS rolling_std_12w,
       avg(y) OVER last_26 AS rolling_mean_26w, stddev_samp(y) OVER last_26 AS rolling_std_26w
FROM cells c
WINDOW last_4 AS (PARTITION BY store, dept ORDER BY week_end ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
       last_12 AS (PARTITION BY store, dept ORDER BY week_end ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING),
       last_26 AS (PARTITION BY store, dept ORDER BY week_end ROWS BETWEEN 26 PRECEDING AND 1 PRECEDING)
