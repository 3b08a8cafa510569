SELECT model_name, run_id, started_at, row_number() OVER so_far AS run_number, wmae, wmape,
       wmae - lag(wmae) OVER so_far AS wmae_change, wmape - lag(wmape) OVER so_far AS wmape_change,
       min(wmae) OVER so_far AS best_wmae
FROM (SELECT DISTINCT * FROM history WHERE run_status = 'success')
WINDOW so_far AS (PARTITION BY model_name ORDER BY started_at, run_id)
