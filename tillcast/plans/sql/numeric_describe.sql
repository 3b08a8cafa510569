SELECT column_name, count(v) AS n, avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q1, median(v) AS median_value, quantile_cont(v, 0.75) AS q3, max(v) AS max_value,
       q3 - q1 AS iqr,
       CASE WHEN n < 3 THEN NULL
            WHEN min_value = max_value THEN 0
            ELSE avg(c ^ 3) / var_pop(v) ^ 1.5 * sqrt(n * (n - 1)) / (n - 2) END AS skew
FROM (SELECT *, v - avg(v) OVER (PARTITION BY column_name) AS c FROM sales_factors WHERE column_name <> 'is_holiday')
GROUP BY column_name
