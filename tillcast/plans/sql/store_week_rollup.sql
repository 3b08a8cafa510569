SELECT source, store, week_end, round(sum(weekly_sales::DECIMAL(30, 6)), 2)::DOUBLE AS weekly_sales,
       coalesce(bool_or(is_holiday), false) AS is_holiday, count(DISTINCT is_holiday) = 2 AS flag_conflict,
       count(*) AS n_rows, count(DISTINCT dept) AS n_depts
FROM both_sources
GROUP BY source, store, week_end
