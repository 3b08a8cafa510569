SELECT run_id, model_name, week_end, count(*) AS n, avg(y_pred - y) AS bias, sum(w * e) / sum(w) AS wmae,
       sum(e) / nullif(sum(abs(y)), 0) AS wape
FROM scored
GROUP BY ALL
