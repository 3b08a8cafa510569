SELECT store, dept, week_end, previous_week, (week_end - previous_week)::INT AS gap_days,
       (gap_days - 1) // 7 AS missing_weeks,
       NOT EXISTS (
           SELECT 1 FROM dept_sales s
           WHERE s.store = g.store AND s.week_end > g.previous_week AND s.week_end < g.week_end
       ) AS store_wide
FROM (
    SELECT *, lag(week_end) OVER (PARTITION BY store, dept ORDER BY week_end) AS previous_week
    FROM (SELECT DISTINCT store, dept, week_end FROM dept_sales)
) g
WHERE week_end - previous_week <> 7
