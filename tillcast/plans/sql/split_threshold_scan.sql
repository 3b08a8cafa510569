WITH pairs AS (
    SELECT coalesce(l.y, 0) AS x, p.y
    FROM panel p LEFT JOIN panel l ON l.store = p.store AND l.week_end = p.week_end - 7
    WHERE p.week_end <= '2012-01-02'
), sides AS (
    SELECT count(*) OVER low AS n_left, count(*) OVER high AS n_right, (x + lead(x) OVER (ORDER BY x)) / 2 AS threshold,
           (n_left * var_pop(y) OVER low + n_right * var_pop(y) OVER high) / (n_left + n_right) AS weighted_mse
    FROM pairs
    WINDOW low AS (ORDER BY x ROWS UNBOUNDED PRECEDING),
           high AS (ORDER BY x ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
    QUALIFY lead(x) OVER (ORDER BY x) > x
)
SELECT *, threshold BETWEEN (SELECT quantile_cont(x, 0.005) FROM pairs) AND (SELECT quantile_cont(x, 0.995) FROM pairs)
              AS in_central_range
FROM sides
