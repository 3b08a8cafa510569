-- Forecasts that have actual sales, with their error and weight.
SELECT *, abs(y - y_pred) AS e, if(is_holiday, 5, 1) AS w,
       CASE WHEN horizon BETWEEN 1 AND 4 THEN '1-4'
            WHEN horizon BETWEEN 5 AND 12 THEN '5-12'
            WHEN horizon BETWEEN 13 AND 39 THEN '13-39'
            ELSE 'other' END AS horizon_group
FROM forecasts JOIN panel USING (store, week_end)
WHERE y_pred IS NOT NULL
