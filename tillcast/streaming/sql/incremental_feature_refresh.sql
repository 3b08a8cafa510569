WITH totals AS (
    SELECT merged, store, week_end, round(sum(weekly_sales::DECIMAL(30, 6)), 2)::DOUBLE AS y
    FROM (SELECT *, unnest([false, true]) AS merged FROM sales)
    WHERE weekly_sales IS NOT NULL AND (merged OR loaded_at < '2012-11-01')
    GROUP BY ALL
), computed AS (
    SELECT merged, store, week_end, [
               y,
               max(y) OVER (by_date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING),
               max(y) OVER (by_date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 28 DAY PRECEDING),
               max(y) OVER (by_date RANGE BETWEEN INTERVAL 84 DAY PRECEDING AND INTERVAL 84 DAY PRECEDING),
               max(y) OVER (by_date RANGE BETWEEN INTERVAL 182 DAY PRECEDING AND INTERVAL 182 DAY PRECEDING),
               max(y) OVER (by_date RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND INTERVAL 364 DAY PRECEDING),
               avg(y) OVER (by_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
               avg(y) OVER (by_date ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING),
               avg(y) OVER (by_date ROWS BETWEEN 26 PRECEDING AND 1 PRECEDING)
           ] AS v
    FROM totals
    WINDOW by_date AS (PARTITION BY merged, store ORDER BY week_end)
)
SELECT store, week_end, v[1] AS y, v[2] AS lag_1w, v[3] AS lag_4w, v[4] AS lag_12w, v[5] AS lag_26w, v[6] AS lag_52w,
       v[7] AS rolling_mean_4w, v[8] AS rolling_mean_12w, v[9] AS rolling_mean_26w,
       CASE WHEN was IS NULL THEN 'inserted'
            WHEN list_bool_or([(v[i] IS NULL) <> (was[i] IS NULL) OR abs(v[i] - was[i]) > 0.0001 FOR i IN range(1, 10)])
                THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM computed LEFT JOIN (SELECT store, week_end, v AS was FROM computed WHERE NOT merged) USING (store, week_end)
WHERE merged
