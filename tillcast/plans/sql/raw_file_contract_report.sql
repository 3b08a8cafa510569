SELECT file_id, column_name, check_name, file_kind, count(*) AS n_bad, min(line_no) AS first_line
FROM file_fields
WHERE check_name IS NOT NULL
GROUP BY ALL
