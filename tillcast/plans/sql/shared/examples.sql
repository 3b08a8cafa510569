-- Each labelled row paired with its store's labelled rows one to ten weeks later.
WITH labelled AS (
    SELECT *, row_number() OVER (PARTITION BY store ORDER BY week_end) AS place FROM prepared WHERE split <> 'test'
)
SELECT o.store, o.week_end AS origin_week, horizon, t.week_end AS target_week, t.weekly_sales AS y_true,
       r.weekly_sales AS y_row_lead, t.lag_52 AS naive52, t.is_holiday AS hol_t, t.week_of_year AS woy_t,
       t.cal_month AS mon_t, o.* EXCLUDE (store, week_end, split, weekly_sales, store_type, place, horizon)
FROM (SELECT *, unnest(range(1, 11))::INT AS horizon FROM labelled) o
JOIN labelled t ON t.store = o.store AND t.week_end = o.week_end + 7 * horizon
LEFT JOIN labelled r ON r.store = o.store AND r.place = o.place + horizon
