WITH trended AS (
    SELECT store, week_end, y, row_number() OVER by_date - 1 AS i, count(*) OVER (PARTITION BY store) AS n,
           CASE WHEN i >= 27 AND i + 25 < n
                THEN (avg(y) OVER (by_date ROWS BETWEEN 26 PRECEDING AND 25 FOLLOWING)
                      + avg(y) OVER (by_date ROWS BETWEEN 27 PRECEDING AND 24 FOLLOWING)) / 2 END AS trend
    FROM weekly_grid
    WINDOW by_date AS (PARTITION BY store ORDER BY week_end)
)
SELECT store, week_end, y, trend,
       if(n >= 104, raw_season - avg(raw_season) OVER (PARTITION BY store), NULL) AS seasonal,
       y - trend - seasonal AS residual
FROM (SELECT *, avg(y - trend) OVER (PARTITION BY store, i % 52) AS raw_season FROM trended)
