-- Sales per store, department and week.
SELECT store, dept, week_end, round(sum(weekly_sales::DECIMAL(30, 6)), 2)::DOUBLE AS y,
       coalesce(bool_or(is_holiday), false) AS is_holiday
FROM sales
GROUP BY ALL
HAVING count(weekly_sales) > 0
