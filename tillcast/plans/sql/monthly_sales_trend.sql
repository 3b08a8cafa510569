SELECT strftime(week_end, '%Y-%m') AS year_month, count(*) AS n, count(DISTINCT store) AS n_stores, avg(y) AS mean_sales
FROM panel
GROUP BY ALL
