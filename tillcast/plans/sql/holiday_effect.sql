WITH named AS (
    SELECT y, CASE WHEN NOT is_holiday THEN 'Regular Week'
                   WHEN week(week_end) IN (5, 6) THEN 'Super Bowl'
                   WHEN week(week_end) IN (35, 36) THEN 'Labor Day'
                   WHEN week(week_end) IN (46, 47) THEN 'Thanksgiving'
                   WHEN week(week_end) IN (51, 52) THEN 'Christmas'
                   ELSE 'Other Holiday' END AS holiday_name
    FROM panel
    UNION ALL
    SELECT y, 'All Holidays' FROM panel WHERE is_holiday
)
SELECT holiday_name, count(*) AS n, avg(y) AS mean_sales, median(y) AS median_sales, stddev_samp(y) AS std_sales,
       round_even(avg(y) / 1e6, 2) AS mean_millions
FROM named
GROUP BY holiday_name
