SELECT store, max(week_end) AS last_week,
       arg_max(c.cpi, week_end) AS cpi, max(week_end) FILTER (c.cpi IS NOT NULL) AS cpi_week,
       (last_week - cpi_week)::INT AS cpi_age_days,
       arg_max(c.unemployment, week_end) AS unemployment,
       max(week_end) FILTER (c.unemployment IS NOT NULL) AS unemployment_week,
       (last_week - unemployment_week)::INT AS unemployment_age_days
FROM conditions c
GROUP BY store
