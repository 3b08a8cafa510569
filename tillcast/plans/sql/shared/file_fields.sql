-- Every contract column of every non-empty delivered line, and the check that it fails, if any.
WITH rules AS (
    SELECT *, column_name NOT LIKE 'MarkDown_' AS required,
           column_name LIKE 'MarkDown_' OR column_name IN ('CPI', 'Unemployment') AS may_be_null
    FROM (
        SELECT file_kind, unnest(string_split(names, ' ')) AS column_name
        FROM (VALUES ('train', 'Store Dept Date Weekly_Sales IsHoliday'),
                     ('test', 'Store Dept Date IsHoliday'),
                     ('stores', 'Store Type Size'),
                     ('features', 'Store Date Temperature Fuel_Price CPI Unemployment IsHoliday'),
                     ('features', 'MarkDown1 MarkDown2 MarkDown3 MarkDown4 MarkDown5')) kinds(file_kind, names)
    )
), texts AS (
    SELECT file_id, file_kind, regexp_split_to_array(coalesce(file_text, ''), '\r\n|\r|\n') AS parts FROM raw_files
), numbered AS (
    SELECT file_id, file_kind, string_split(parts[1], ',') AS names, unnest(parts) AS line,
           generate_subscripts(parts, 1)::INT AS line_no
    FROM texts
), fields AS (
    SELECT *, list_position(names, column_name) AS place,
           nullif(nullif(nullif(string_split(line, ',')[place], ''), 'NA'), 'NaN') AS field
    FROM numbered JOIN rules USING (file_kind)
    WHERE line_no = 1 OR line <> ''
)
SELECT file_id, file_kind, line_no, column_name, field,
       CASE WHEN line_no = 1 THEN if(place IS NULL AND required, 'missing_column', NULL)
            WHEN place IS NULL THEN NULL
            WHEN field IS NULL THEN if(may_be_null, NULL, 'null')
            WHEN NOT CASE WHEN column_name IN ('Store', 'Dept', 'Size') THEN regexp_full_match(field, '[0-9]{1,18}')
                          WHEN column_name = 'IsHoliday' THEN lower(field) IN ('true', 'false')
                          WHEN column_name = 'Type' THEN true
                          WHEN column_name = 'Date' THEN regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                              AND field >= '0001'
                                                         AND try_cast(field AS DATE) IS NOT NULL
                          ELSE regexp_full_match(field, '-?[0-9]+([.][0-9]+)?') END THEN 'type' END AS check_name
FROM fields
