-- Same-week-last-year forecasts of the folds' and the holdout's test examples.
WITH tested AS (
    SELECT e.*, fold
    FROM examples e JOIN folds ON target_week BETWEEN first_test_week AND last_test_week AND origin_week >= cut_week
    UNION ALL
    SELECT *, 0 FROM examples WHERE origin_week = (SELECT max(week_end) FROM prepared WHERE split = 'train')
)
SELECT store, origin_week, horizon, fold, target_week, y_true, naive52 AS y_pred, hol_t = 1 AS is_holiday FROM tested
