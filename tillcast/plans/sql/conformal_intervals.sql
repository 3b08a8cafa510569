SELECT run_id, model_name, store, week_end, y AS y_true, y_pred, y_pred - q AS y_pred_lower, y_pred + q AS y_pred_upper
FROM forecasts LEFT JOIN panel USING (store, week_end) LEFT JOIN half_widths USING (run_id, model_name)
WHERE y_pred IS NOT NULL
