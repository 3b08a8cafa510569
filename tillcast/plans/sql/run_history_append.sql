WITH listed AS (
    SELECT run_id, started_at, job_name, run_status, unnest(json_keys(manifest, '$.metrics_summary')) AS model_name,
           unnest(json_extract(manifest, '$.metrics_summary.*')) AS metrics,
           generate_subscripts(json_keys(manifest, '$.metrics_summary'), 1) AS place
    FROM newest_writes
    WHERE run_status = 'success' AND run_id NOT IN (SELECT run_id FROM run_history)
)
SELECT *, false AS appended FROM history
UNION ALL
SELECT run_id, started_at, job_name, model_name,
       if(json_type(metrics, '$.wmae') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), metrics ->> '$.wmae', NULL)::DOUBLE,
       if(json_type(metrics, '$.wmape') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), metrics ->> '$.wmape', NULL)::DOUBLE,
       NULL, run_status, true
FROM listed
QUALIFY row_number() OVER (PARTITION BY run_id, model_name ORDER BY place DESC) = 1
