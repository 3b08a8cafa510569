SELECT store, week_end, round(sum(weekly_sales::DECIMAL(30, 6)), 2)::DOUBLE AS weekly_sales,
       coalesce(bool_or(is_holiday), false) AS is_holiday, count(*) AS n_rows,
       count(*) FILTER (loaded_at::DATE - week_end > 7) AS n_late, max(loaded_at) AS last_loaded_at
FROM sales
GROUP BY store, week_end
