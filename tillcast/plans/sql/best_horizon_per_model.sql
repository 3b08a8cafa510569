SELECT run_id, model_name, metric, first(horizon ORDER BY v, horizon) AS best_horizon, min(v) AS best_value,
       min(v) / nullif(avg(v), 0) - 1 AS versus_mean
FROM (
    SELECT run_id, model_name, horizon, avg(e) AS mae, sqrt(avg(e * e)) AS rmse,
           sum(e) / nullif(sum(abs(y)), 0) AS wape, sum(w * e) / sum(w) AS wmae
    FROM scored
    GROUP BY ALL
) UNPIVOT (v FOR metric IN (mae, rmse, wape, wmae))
GROUP BY ALL
