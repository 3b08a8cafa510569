SELECT grain, if(grain = 'all', 'all', coalesce(store_type, 'unknown')) AS store_type, count(*) AS n_stores,
       avg(mean_sales) AS mean_level, stddev_samp(mean_sales) AS std_level, min(mean_sales) AS min_level,
       max(mean_sales) AS max_level, count(store_size) AS n_sized,
       nullif(corr(mean_sales, store_size), 'NaN') AS size_correlation
FROM (SELECT *, unnest(['type', 'all']) AS grain FROM store_levels JOIN stores USING (store))
GROUP BY ALL
