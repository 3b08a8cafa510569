SELECT *, avg(total - trend_4w) OVER (PARTITION BY week(week_end)) AS seasonal, total - trend_4w - seasonal AS residual
FROM (
    SELECT week_end, sum(y) AS total,
           avg(total) OVER (ORDER BY week_end ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING) AS trend_4w,
           avg(total) OVER (ORDER BY week_end ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING) AS trend_12w
    FROM panel
    GROUP BY week_end
)
