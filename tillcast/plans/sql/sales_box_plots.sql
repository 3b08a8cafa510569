WITH plotted AS (
    SELECT 'holiday' AS dimension, if(is_holiday, 'holiday', 'regular') AS segment, y AS v FROM panel
    UNION ALL
    SELECT 'store_type', coalesce(store_type, 'unknown'), y FROM panel LEFT JOIN stores USING (store)
    UNION ALL
    SELECT 'cv_by_type', coalesce(store_type, 'unknown'), cv
    FROM store_levels LEFT JOIN stores USING (store)
    WHERE cv IS NOT NULL
), boxes AS (
    SELECT dimension, segment, count(*) AS n, quantile_cont(v, 0.25) AS q1, median(v) AS median_value,
           quantile_cont(v, 0.75) AS q3
    FROM plotted
    GROUP BY ALL
)
SELECT dimension, segment, n, q1, median_value, q3, least(min(v) FILTER (inside), q1) AS whisker_low,
       greatest(max(v) FILTER (inside), q3) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM (
    SELECT *, v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM plotted JOIN boxes USING (dimension, segment)
)
GROUP BY dimension, segment, n, q1, median_value, q3
