SELECT area, last(run_id ORDER BY written_at, write_id) AS run_id, max(written_at) AS finished_at,
       count(DISTINCT run_id) AS n_successful_runs
FROM (SELECT *, unnest(areas) AS area FROM run_manifests WHERE run_status = 'success')
WHERE area IS NOT NULL
GROUP BY area
