WITH metrics AS (
    SELECT fold = 0 AS is_holdout, h AS horizon, avg(e) AS mae, sqrt(avg(e * e)) AS rmse,
           sum(e) / sum(abs(y_true)) AS wape, sum(w * e) / sum(w) AS wmae
    FROM (
        SELECT *, abs(y_true - y_pred) AS e, if(is_holiday, 5, 1) AS w, unnest([0, horizon]) AS h
        FROM naive52_predictions
    )
    GROUP BY ALL
)
SELECT 'naive52' AS model_name, horizon, c.mae AS cv_mae, c.rmse AS cv_rmse, c.wape AS cv_wape, c.wmae AS cv_wmae,
       v.mae AS val_mae, v.rmse AS val_rmse, v.wape AS val_wape, v.wmae AS val_wmae
FROM (FROM metrics WHERE NOT is_holdout) c FULL JOIN (FROM metrics WHERE is_holdout) v USING (horizon)
