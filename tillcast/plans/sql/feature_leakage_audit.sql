WITH variants AS (
    SELECT way, store, week_end, split, if(way = 'alone', split, '') AS part,
           if(split = 'train' OR way = 'visible', y, NULL) AS y
    FROM (
        SELECT *, if(week_end <= '2012-01-02', 'train', 'valid') AS split,
               unnest(['standard', 'alone', 'visible']) AS way
        FROM panel
        WHERE week_end <= '2012-12-31'
    )
), earlier AS (
    SELECT *, list(y) OVER (PARTITION BY way, store, part ORDER BY week_end
           ROWS BETWEEN 26 PRECEDING AND 1 PRECEDING) AS ys
    FROM variants
), computed AS (
    SELECT v.way, v.store, v.week_end, v.split, format('lag_{}w', n) AS feature, l.y AS v
    FROM (SELECT *, unnest([1, 4, 12, 26, 52]) AS n FROM variants) v
    LEFT JOIN variants l ON l.way = v.way AND l.store = v.store AND l.part = v.part AND l.week_end = v.week_end - 7 * n
    UNION ALL
    SELECT way, store, week_end, split, unnest([format('rolling_mean_{}w', n), format('rolling_std_{}w', n)]),
           unnest([list_avg(ys[-n:]), list_stddev_samp(ys[-n:])])
    FROM (SELECT *, unnest([4, 12, 26]) AS n FROM earlier)
), compared AS (
    SELECT *, max(v) FILTER (way = 'standard') OVER (PARTITION BY store, week_end, feature) AS standard,
           (v IS NULL) <> (standard IS NULL) OR abs(v - standard) > 0.0001 AS changed
    FROM computed
)
SELECT split, feature, count(*) FILTER (way = 'standard') AS n_rows,
       count(*) FILTER (way = 'standard' AND v IS NULL) AS n_null,
       count(*) FILTER (way = 'alone' AND changed) AS n_changed_alone,
       count(*) FILTER (way = 'visible' AND changed) AS n_changed_visible
FROM compared
GROUP BY ALL
