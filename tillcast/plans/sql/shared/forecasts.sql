-- Logged forecasts, each once.
SELECT DISTINCT * REPLACE (if(isnan(y_pred), NULL, y_pred) AS y_pred) FROM forecast_log
