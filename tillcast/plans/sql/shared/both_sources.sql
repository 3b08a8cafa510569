-- Sales and requests stacked.
SELECT 'train' AS source, store, dept, week_end, weekly_sales, is_holiday FROM sales
UNION ALL
SELECT 'test', store, dept, week_end, NULL, is_holiday FROM dept_requests
