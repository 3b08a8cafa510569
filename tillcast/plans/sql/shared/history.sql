-- The metric history with NaN as null.
SELECT run_id, started_at, job_name, model_name,
       if(isnan(COLUMNS('wmae|wmape|coverage_95')), NULL, COLUMNS('wmae|wmape|coverage_95')), run_status
FROM run_history
