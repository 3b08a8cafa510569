WITH train AS (SELECT * FROM panel WHERE week_end <= '2012-01-02')
SELECT v.store, v.week_end, week(v.week_end)::INT AS week_of_year, v.y AS y_true,
       coalesce(avg(t.y), (SELECT avg(y) FROM train)) AS y_pred, count(t.y) AS n_history, n_history = 0 AS used_fallback
FROM panel v LEFT JOIN train t ON t.store = v.store AND week(t.week_end) = week(v.week_end)
WHERE v.week_end > '2012-01-02' AND v.week_end <= '2012-12-31'
GROUP BY v.store, v.week_end, v.y
