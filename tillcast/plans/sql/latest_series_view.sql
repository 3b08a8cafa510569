SELECT store, week_end, run_id, y AS y_true, max(y_pred) FILTER (model_name = 'naive') AS naive,
       max(y_pred) FILTER (model_name = 'random_forest') AS random_forest,
       max(y_pred) FILTER (model_name = 'boosted_trees') AS boosted_trees,
       max(y_pred) FILTER (model_name = 'boosted_trees_tuned') AS boosted_trees_tuned,
       boosted_trees_tuned - q AS y_pred_lower, boosted_trees_tuned + q AS y_pred_upper
FROM forecasts JOIN latest_run USING (run_id)
LEFT JOIN panel USING (store, week_end)
LEFT JOIN (SELECT run_id, q FROM half_widths WHERE model_name = 'boosted_trees_tuned') USING (run_id)
GROUP BY store, week_end, run_id, y, q
