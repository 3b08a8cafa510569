SELECT store, n_weeks, total_sales, mean_sales, row_number() OVER (ORDER BY mean_sales DESC, store) AS mean_rank,
       total_rank, mean_rank <= 5 AS is_top_five, mean_rank > m - 5 AS is_bottom_five, mover
FROM store_levels
