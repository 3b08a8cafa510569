WITH train AS (
    SELECT * FROM cells WHERE week_end <= '2012-01-02'
), errors AS (
    SELECT y, seasonal IS NULL AS fallback, abs(y - coalesce(seasonal, (SELECT avg(y) FROM train))) AS e,
           if(is_holiday, 5, 1) AS w,
           unnest(['all', if(abs(y) < 1, 'near_zero', 'normal'), if(known, 'has_history', 'cold_start')]) AS segment
    FROM (SELECT *, week(week_end) AS iso_week FROM cells WHERE week_end > '2012-01-02' AND week_end <= '2012-12-31')
    LEFT JOIN (SELECT store, dept, week(week_end) AS iso_week, avg(y) AS seasonal FROM train GROUP BY ALL)
        USING (store, dept, iso_week)
    LEFT JOIN (SELECT DISTINCT store, dept, true AS known FROM train) USING (store, dept)
)
SELECT segment, count(*) AS n, count(*) FILTER (fallback) AS n_fallback, sum(w * e) / sum(w) AS wmae,
       sum(w * e / (abs(y) + 1e-8)) / sum(w) AS wmape
FROM errors
GROUP BY segment
