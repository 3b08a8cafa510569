-- The named, non-null effects of the attribution log.
SELECT * REPLACE (if(isnan(feature_value), NULL, feature_value) AS feature_value)
FROM (SELECT run_id, model_name, fold, unnest(effects, recursive := true) FROM (SELECT DISTINCT * FROM attribution_log))
WHERE feature IS NOT NULL AND NOT isnan(effect)
