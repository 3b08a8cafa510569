SELECT file_id, len(regexp_split_to_array(regexp_replace(file_text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) - 1 AS n_rows,
       expected_rows, n_rows - expected_rows AS surplus,
       CASE WHEN file_text IS NULL THEN 'missing'
            WHEN expected_rows IS NULL THEN 'unstated'
            WHEN surplus = 0 THEN 'ok'
            ELSE 'warning' END AS verdict
FROM raw_files
