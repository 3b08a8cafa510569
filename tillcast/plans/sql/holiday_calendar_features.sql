SELECT *, (next_holiday - week_end)::INT AS days_to_next_holiday,
       make_date(year(week_end), 12, 24) BETWEEN week_end - 6 AND week_end AS is_pre_christmas_peak
FROM (
    SELECT DISTINCT store, week_end, week(week_end)::INT AS week_of_year,
           (SELECT min(h.week_end) FROM holiday_weeks h WHERE h.week_end >= b.week_end) AS next_holiday
    FROM both_sources b
)
