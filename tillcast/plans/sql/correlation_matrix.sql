WITH used AS (SELECT * FROM sales_factors WHERE column_name NOT IN ('lag_4', 'lag_12'))
SELECT column_a, column_b, count(a) AS n, if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS pearson_r,
       CASE WHEN column_a = 'y' AND pearson_r IS NOT NULL
            THEN row_number() OVER (PARTITION BY column_a ORDER BY pearson_r DESC NULLS LAST, column_b)::INT
       END AS target_rank
FROM (
    SELECT l.column_name AS column_a, r.column_name AS column_b, if(r.v IS NULL, NULL, l.v) AS a,
           if(l.v IS NULL, NULL, r.v) AS b
    FROM used l JOIN used r USING (store, week_end)
)
GROUP BY column_a, column_b
