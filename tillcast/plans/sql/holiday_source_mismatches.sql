SELECT source, store, week_end, c.is_holiday AS conditions_flag, count(*) AS n_rows,
       count(*) FILTER (s.is_holiday <> c.is_holiday) AS n_mismatched
FROM both_sources s JOIN conditions c USING (store, week_end)
GROUP BY ALL
HAVING n_mismatched > 0
