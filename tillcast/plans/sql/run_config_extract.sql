WITH members AS (
    SELECT run_id, details, manifest,
           (manifest -> '$.config_snapshot.split.train_end_date')::TEXT AS train_end,
           (manifest -> '$.config_snapshot.split.valid_end_date')::TEXT AS valid_end,
           (manifest -> '$.config_snapshot.tree.max_depth')::TEXT AS depth_text,
           (manifest -> '$.config_snapshot.tree.min_samples_leaf')::TEXT AS leaf_text,
           (manifest -> '$.horizon_weeks')::TEXT AS weeks_text
    FROM newest_writes
)
SELECT run_id,
       CASE WHEN details IS NULL THEN 'missing' WHEN manifest IS NULL THEN 'malformed' ELSE 'ok' END AS details_state,
       try_cast(regexp_extract(train_end, '^"([0-9]{4}-[0-9]{2}-[0-9]{2})"$', 1) AS DATE) AS train_end_date,
       try_cast(regexp_extract(valid_end, '^"([0-9]{4}-[0-9]{2}-[0-9]{2})"$', 1) AS DATE) AS valid_end_date,
       valid_end_date - 7 * floor((valid_end_date - train_end_date) / 7)::INT AS train_cut,
       try_cast(regexp_extract(weeks_text, '^-?[0-9]+$') AS INT) AS horizon_weeks,
       try_cast(regexp_extract(depth_text, '^-?[0-9]+$') AS INT) AS max_depth,
       try_cast(regexp_extract(leaf_text, '^-?[0-9]+$') AS INT) AS min_samples_leaf,
       CASE WHEN json_type(manifest, '$.metrics_summary') = 'OBJECT'
            THEN list_unique(json_keys(manifest, '$.metrics_summary'))::INT END AS n_models
FROM members
