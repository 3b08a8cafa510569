SELECT *
FROM (
    SELECT run_id, week_end, count(*) AS n_stores, sum(y) AS actual_total
    FROM (SELECT DISTINCT run_id, store, week_end FROM forecasts) LEFT JOIN panel USING (store, week_end)
    GROUP BY ALL
) JOIN (
    SELECT run_id, week_end, sum(y_pred) FILTER (model_name = 'naive') AS naive,
           sum(y_pred) FILTER (model_name = 'decision_tree') AS decision_tree,
           sum(y_pred) FILTER (model_name = 'random_forest') AS random_forest,
           sum(y_pred) FILTER (model_name = 'adaboost') AS adaboost,
           sum(y_pred) FILTER (model_name = 'boosted_trees') AS boosted_trees,
           sum(y_pred) FILTER (model_name = 'boosted_trees_tuned') AS boosted_trees_tuned
    FROM forecasts
    GROUP BY ALL
) USING (run_id, week_end)
