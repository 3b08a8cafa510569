SELECT store, week_end, last_value(c.cpi IGNORE NULLS) OVER so_far AS cpi,
       last_value(c.unemployment IGNORE NULLS) OVER so_far AS unemployment,
       c.cpi IS NULL AND count(c.cpi) OVER so_far > 0 AS cpi_is_forward_filled,
       c.unemployment IS NULL AND count(c.unemployment) OVER so_far > 0 AS unemployment_is_forward_filled
FROM conditions c
WINDOW so_far AS (PARTITION BY store ORDER BY week_end)
