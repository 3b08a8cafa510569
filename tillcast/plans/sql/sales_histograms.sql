WITH amounts AS (
    SELECT 'raw' AS population, 100 AS bins, weekly_sales AS v FROM sales WHERE weekly_sales IS NOT NULL
    UNION ALL SELECT 'negative', 60, weekly_sales FROM sales WHERE weekly_sales < 0
    UNION ALL SELECT 'store_week', 80, y FROM panel
), in_cents AS (
    SELECT population, bins, round(v::DECIMAL(30, 6) * 100)::BIGINT AS c FROM amounts
), ranges AS (
    SELECT population, bins, min(c) - if(min(c) = max(c), 50, 0) AS lo, max(c) + if(min(c) = max(c), 50, 0) AS hi
    FROM in_cents
    GROUP BY ALL
), counts AS (
    SELECT population, if(c = hi, bins, bins * (c - lo) // (hi - lo) + 1) AS bin, count(*) AS n
    FROM in_cents JOIN ranges USING (population, bins)
    GROUP BY ALL
)
SELECT population, bin::INT AS bin, (lo + (bin - 1) * (hi - lo) / bins) / 100 AS lower_edge,
       (lo + bin * (hi - lo) / bins) / 100 AS upper_edge, coalesce(n, 0) AS n
FROM (SELECT *, unnest(generate_series(1, bins)) AS bin FROM ranges) LEFT JOIN counts USING (population, bin)
