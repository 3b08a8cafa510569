SELECT store, store_type, mean_sales, std_sales, cv, quantile_cont(cv, 0.9) OVER () AS cv_p90,
       cv > cv_p90 AS is_volatile,
       row_number() OVER (ORDER BY cv DESC, store) AS cv_rank, cv_rank <= 5 AS is_top_five,
       cv_rank > count(*) OVER () - 5 AS is_bottom_five
FROM store_levels JOIN stores USING (store)
WHERE cv IS NOT NULL
