-- Each store's sales level, variation and speed.
SELECT store, count(*) AS n_weeks, sum(y::DECIMAL(30, 2))::DOUBLE AS total_sales, total_sales / n_weeks AS mean_sales,
       stddev_samp(y) AS std_sales, std_sales / nullif(mean_sales, 0) AS cv,
       min(week_end) <= '2012-01-02' AS has_history,
       row_number() OVER (ORDER BY total_sales DESC, store) AS total_rank, count(*) OVER () AS m,
       CASE WHEN total_rank <= m // 3 THEN 'fast' WHEN total_rank > m - m // 3 THEN 'slow' ELSE 'medium' END AS mover
FROM panel
GROUP BY store
