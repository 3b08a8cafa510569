-- Each run's newest manifest write, and its details if they are a JSON object.
SELECT *, CASE WHEN json_valid(details) THEN if(json_type(details) = 'OBJECT', details, NULL) END AS manifest
FROM run_manifests
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY written_at DESC, write_id DESC) = 1
