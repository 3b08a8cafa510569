SELECT dept, exact::DOUBLE AS total, row_number() OVER so_far AS sales_rank,
       exact::DOUBLE / nullif(sum(exact) OVER (), 0) AS sales_share,
       (sum(exact) OVER so_far)::DOUBLE / nullif(sum(exact) OVER (), 0) AS cumulative_share,
       sales_rank <= 10 AS is_top_ten
FROM (SELECT dept, round(sum(weekly_sales::DECIMAL(30, 6)), 2) AS exact FROM sales GROUP BY dept)
WHERE exact IS NOT NULL
WINDOW so_far AS (ORDER BY exact DESC, dept)
