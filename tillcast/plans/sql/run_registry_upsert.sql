SELECT run_id, write_id, job_name, started_at, if(run_status = 'running', NULL, written_at) AS finished_at, run_status,
       (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_seconds, n_writes
FROM newest_writes JOIN (SELECT run_id, count(*) AS n_writes FROM run_manifests GROUP BY run_id) USING (run_id)
