SELECT run_id, model_name, pooled, if(pooled, 0, horizon) AS horizon, count(*) AS n, avg(e) AS mae,
       sqrt(avg(e * e)) AS rmse, sum(e) / nullif(sum(abs(y)), 0) AS wape, sum(w * e) / sum(w) AS wmae,
       sum(w * e / (abs(y) + 1e-8)) / sum(w) AS wmape
FROM (SELECT *, unnest([false, true]) AS pooled FROM scored)
GROUP BY ALL
