SELECT run_id, model_name, feature, count(*) AS n, avg(effect) AS mean_effect, avg(abs(effect)) AS importance,
       importance / nullif(sum(importance) OVER (PARTITION BY run_id, model_name), 0) AS importance_share,
       row_number() OVER (PARTITION BY run_id, model_name ORDER BY importance DESC, feature)::INT AS importance_rank
FROM entries
GROUP BY run_id, model_name, feature
