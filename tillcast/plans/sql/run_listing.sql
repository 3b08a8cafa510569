SELECT area, run_id, row_number() OVER (PARTITION BY area ORDER BY run_id DESC) AS list_position
FROM (SELECT DISTINCT run_id, unnest(areas) AS area FROM run_manifests)
WHERE area IS NOT NULL AND regexp_full_match(run_id, '[^\r\n]+_[0-9]{8}_[0-9]{6}(_[0-9]+)?')
