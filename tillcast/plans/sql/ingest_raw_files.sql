WITH clean AS (
    SELECT file_id, line_no, file_kind, map(list(column_name), list(field)) AS f
    FROM file_fields
    WHERE line_no > 1 AND file_id NOT IN (SELECT file_id FROM file_fields WHERE check_name = 'missing_column')
    GROUP BY ALL
    HAVING count(check_name) = 0
)
SELECT file_id, line_no, file_kind, f['Store']::BIGINT AS store, f['Dept']::BIGINT AS dept, f['Date']::DATE AS week_end,
       f['Weekly_Sales']::DOUBLE AS weekly_sales, f['IsHoliday']::BOOLEAN AS is_holiday,
       f['Temperature']::DOUBLE AS temperature, f['Fuel_Price']::DOUBLE AS fuel_price,
       f['MarkDown1']::DOUBLE AS markdown1, f['MarkDown2']::DOUBLE AS markdown2, f['MarkDown3']::DOUBLE AS markdown3,
       f['MarkDown4']::DOUBLE AS markdown4, f['MarkDown5']::DOUBLE AS markdown5, f['CPI']::DOUBLE AS cpi,
       f['Unemployment']::DOUBLE AS unemployment, f['Type'] AS store_type, f['Size']::BIGINT AS store_size
FROM clean
