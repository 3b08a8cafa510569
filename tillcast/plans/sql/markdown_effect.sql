SELECT if(has_markdown, 'markdown', 'none') AS promo, campaign_start, count(*) AS n, avg(y) AS mean_sales,
       quantile_cont(y, 0.25) AS q1, median(y) AS median_sales, quantile_cont(y, 0.75) AS q3
FROM panel
JOIN (SELECT *, min(week_end) FILTER (has_markdown) OVER () AS campaign_start FROM conditions) USING (store, week_end)
WHERE week_end >= campaign_start
GROUP BY ALL
