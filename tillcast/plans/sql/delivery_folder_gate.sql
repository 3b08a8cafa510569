WITH newest AS (
    SELECT *, regexp_replace(file_name, '/?[^/]*$', '') AS folder,
           file_kind IN ('train', 'test', 'features', 'stores') AND file_text IS NOT NULL AS is_present,
           len(regexp_split_to_array(regexp_replace(file_text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) - 1 AS n_lines
    FROM raw_files
    QUALIFY row_number() OVER (PARTITION BY folder, file_kind ORDER BY received_at DESC, file_id DESC) = 1
), failures AS (
    SELECT file_id, count(check_name) AS n_bad FROM file_fields GROUP BY ALL
)
SELECT folder, (4 - count(*) FILTER (is_present))::INT AS n_missing,
       coalesce(sum(n_lines) FILTER (is_present), 0)::BIGINT AS n_rows,
       (count(*) FILTER (is_present AND n_lines <> expected_rows))::INT AS n_miscounted,
       coalesce(sum(n_bad) FILTER (is_present), 0)::BIGINT AS n_failures,
       CASE WHEN n_missing > 0 THEN 'incomplete'
            WHEN n_failures > 0 THEN 'invalid'
            WHEN n_miscounted > 0 THEN 'miscounted'
            ELSE 'ready' END AS verdict
FROM newest LEFT JOIN failures USING (file_id)
GROUP BY folder
