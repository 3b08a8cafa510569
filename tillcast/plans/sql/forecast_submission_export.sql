WITH chosen AS (
    SELECT run_id, model_name
    FROM scored JOIN latest_run USING (run_id)
    GROUP BY run_id, model_name
    ORDER BY sum(w * e) / sum(w), model_name
    LIMIT 1
), wanted AS (
    SELECT DISTINCT store, week_end, (SELECT run_id FROM chosen) AS run_id,
           (SELECT model_name FROM chosen) AS model_name
    FROM dept_requests
)
SELECT wanted.*, y_pred AS forecast
FROM wanted LEFT JOIN forecasts USING (run_id, model_name, store, week_end)
WHERE model_name IS NOT NULL
