SELECT run_id, model_name, store, count(e) AS n, ceil(0.95 * (n + 1))::BIGINT AS k, list_sort(list(e))[k] AS store_q,
       q AS model_q, coalesce(store_q, q) AS half_width
FROM (SELECT DISTINCT run_id, model_name, store FROM forecasts)
LEFT JOIN (SELECT * FROM scored JOIN calibration_weeks USING (week_end)) USING (run_id, model_name, store)
LEFT JOIN half_widths USING (run_id, model_name)
GROUP BY run_id, model_name, store, q
