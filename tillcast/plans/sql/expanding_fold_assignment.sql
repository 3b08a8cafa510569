SELECT fold, horizon, cut_week, first_test_week, last_test_week, count(*) FILTER (target_week <= cut_week) AS n_train,
       count(*) FILTER (target_week BETWEEN first_test_week AND last_test_week AND origin_week >= cut_week) AS n_test,
       max(target_week) FILTER (target_week <= cut_week) AS last_train_target
FROM (SELECT *, unnest(range(1, 11))::INT AS horizon FROM folds) LEFT JOIN examples USING (horizon)
GROUP BY ALL
