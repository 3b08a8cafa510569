-- The latest run that wrote predictions successfully.
SELECT run_id
FROM run_manifests
WHERE run_status = 'success' AND list_contains(areas, 'predictions')
ORDER BY written_at DESC, write_id DESC
LIMIT 1
