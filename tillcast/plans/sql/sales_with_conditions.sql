SELECT store, dept, week_end, weekly_sales, s.is_holiday AS holiday_in_sales, c.is_holiday AS holiday_in_conditions,
       temperature, fuel_price, markdown1, markdown2, markdown3, markdown4, markdown5,
       coalesce(has_markdown, false) AS has_markdown, cpi, unemployment, store_type, store_size
FROM sales s LEFT JOIN conditions c USING (store, week_end) LEFT JOIN stores USING (store)
