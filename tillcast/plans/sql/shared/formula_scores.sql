-- Uploaded rows scored without saved models.
SELECT *, if(model_name = 'naive52', 'naive52', 'fallback') AS scored_by,
       if(model_name = 'naive52', lag_52, 0.75 * lag_52 + 0.25 * rolling_mean_4w) AS predicted_sales
FROM (
    SELECT row_id, upload_id, store, week_end, model_name, horizon,
           if(isnan(COLUMNS('weekly_sales|lag_52|rolling')), NULL, COLUMNS('weekly_sales|lag_52|rolling'))
    FROM scoring_uploads
)
