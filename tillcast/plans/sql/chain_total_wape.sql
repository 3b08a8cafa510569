SELECT run_id, model_name, sum(n)::BIGINT AS n, count(*) AS n_weeks, sum(e) / nullif(sum(size), 0) AS store_wape,
       sum(abs(actual - forecast)) / nullif(sum(abs(actual)), 0) AS total_wape
FROM (
    SELECT run_id, model_name, week_end, count(*) AS n, sum(e) AS e, sum(abs(y)) AS size, sum(y) AS actual,
           sum(y_pred) AS forecast
    FROM scored
    GROUP BY ALL
)
GROUP BY ALL
