SELECT run_id, model_name, feature, if(feature_value IS NULL, 0, 10 * smaller // m + 1)::INT AS bin, count(*) AS n,
       min(feature_value) AS min_value, max(feature_value) AS max_value, avg(effect) AS mean_effect
FROM (
    SELECT *, rank() OVER (PARTITION BY run_id, model_name, feature ORDER BY feature_value NULLS LAST) - 1 AS smaller,
           count(feature_value) OVER (PARTITION BY run_id, model_name, feature) AS m
    FROM entries
)
GROUP BY ALL
