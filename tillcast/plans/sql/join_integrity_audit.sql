SELECT store, count(*) AS n_rows, count(DISTINCT week_end) AS n_weeks, count(DISTINCT (dept, week_end)) AS n_cells,
       count(DISTINCT dept) * n_weeks AS n_grid, count(*) FILTER (m IS NULL) AS n_unmatched,
       sum(coalesce(m, 1))::BIGINT AS n_joined, n_joined = n_rows AS row_preserving
FROM dept_sales
LEFT JOIN (SELECT store, week_end, count(*) AS m FROM store_conditions GROUP BY ALL) USING (store, week_end)
GROUP BY store
