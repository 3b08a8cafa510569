SELECT week_end, year(week_end)::INT AS cal_year, count(*) AS n_stores, sum(y) AS total_sales, avg(y) AS mean_sales,
       week_end IN (SELECT week_end FROM holiday_weeks) AS is_holiday,
       if(month(week_end) = 12, day(week_end), NULL)::INT AS december_day,
       CASE WHEN month(week_end) = 12
            THEN row_number() OVER (PARTITION BY cal_year, month(week_end) ORDER BY mean_sales DESC, week_end)::INT
       END AS december_rank
FROM panel
GROUP BY week_end
