-- One row per store-week of the feed and column that may be missing.
SELECT store, week_end, column_name, v
FROM conditions
UNPIVOT INCLUDE NULLS (v FOR column_name IN (markdown1, markdown2, markdown3, markdown4, markdown5, cpi, unemployment))
