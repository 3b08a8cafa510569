SELECT row_id, upload_id, store, week_end, scored_by, predicted_sales,
       100 * (predicted_sales - lag_52) / nullif(lag_52, 0) AS percent_vs_last_year
FROM formula_scores
