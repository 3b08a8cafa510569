WITH placed AS (
    SELECT store, week_end,
           CASE WHEN week_end <= '2012-01-02' THEN 1
                WHEN week_end IN (FROM calibration_weeks) THEN 3 ELSE 2 END AS place
    FROM panel
    WHERE week_end <= '2012-12-31'
    UNION
    SELECT store, week_end, 4 FROM dept_requests
)
SELECT ['train', 'tune', 'calib', 'test'][place] AS split, count(*) AS n_rows, count(DISTINCT store) AS n_stores,
       count(DISTINCT week_end) AS n_weeks, min(week_end) AS first_week, max(week_end) AS last_week,
       (first_week - lag(last_week) OVER (ORDER BY place))::INT AS gap_days, coalesce(gap_days > 0, true) AS in_order,
       count(*) FILTER (earliest < place) AS n_overlap
FROM (SELECT *, min(place) OVER (PARTITION BY store, week_end) AS earliest FROM placed)
GROUP BY place
