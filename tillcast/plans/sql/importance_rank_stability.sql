WITH importances AS (
    SELECT run_id, model_name, fold, feature, avg(abs(effect)) AS importance FROM entries GROUP BY ALL
), shared_features AS (
    SELECT run_id, model_name, a.fold AS fold_a, b.fold AS fold_b, feature, a.importance AS in_a, b.importance AS in_b
    FROM importances a JOIN importances b USING (run_id, model_name, feature)
    WHERE a.fold < b.fold
), ranks AS (
    SELECT run_id, model_name, fold_a, fold_b, s.feature,
           sum(sign(s.in_a - o.in_a)) / 2 AS rank_a, sum(sign(s.in_b - o.in_b)) / 2 AS rank_b
    FROM shared_features s JOIN shared_features o USING (run_id, model_name, fold_a, fold_b)
    GROUP BY ALL
)
SELECT run_id, model_name, fold_a, fold_b, count(*) AS n_features,
       nullif(corr(rank_a, rank_b), 'NaN') AS rank_correlation
FROM ranks
GROUP BY ALL
