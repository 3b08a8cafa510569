WITH amounts AS (
    SELECT 'raw' AS grain, week_end, weekly_sales AS v, NULL AS bad_lag FROM sales WHERE weekly_sales IS NOT NULL
    UNION ALL
    SELECT 'store_week', week_end, y, coalesce(lag(y, 1) OVER by_date <= 0 OR lag(y, 52) OVER by_date <= 0, false)
    FROM panel
    WINDOW by_date AS (PARTITION BY store ORDER BY week_end)
)
SELECT grain, year(week_end)::INT AS cal_year, count(*) AS n_values, count(*) FILTER (v < 0) AS n_negative,
       count(*) FILTER (v = 0) AS n_zero, count(*) FILTER (abs(v) < 1) AS n_near_zero, min(v) AS min_value,
       round(sum(v::DECIMAL(30, 6)), 2)::DOUBLE AS total,
       round(coalesce(sum(v::DECIMAL(30, 6)) FILTER (v < 0), 0), 2)::DOUBLE AS negative_total,
       sum(bad_lag::INT)::BIGINT AS n_nonpositive_lags
FROM amounts
GROUP BY ALL
