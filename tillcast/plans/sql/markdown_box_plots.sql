WITH plotted AS (
    SELECT if(has_markdown, 'markdown', 'none') AS promo, y
    FROM panel JOIN conditions USING (store, week_end)
    WHERE week_end >= (SELECT min(week_end) FROM conditions WHERE has_markdown)
), boxes AS (
    SELECT promo, count(*) AS n, quantile_cont(y, 0.25) AS q1, median(y) AS median_value, quantile_cont(y, 0.75) AS q3
    FROM plotted
    GROUP BY promo
)
SELECT promo, n, q1, median_value, q3, least(min(y) FILTER (inside), q1) AS whisker_low,
       greatest(max(y) FILTER (inside), q3) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM (SELECT *, y BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside FROM plotted JOIN boxes USING (promo))
GROUP BY promo, n, q1, median_value, q3
