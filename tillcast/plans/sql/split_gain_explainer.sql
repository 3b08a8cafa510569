WITH RECURSIVE explained AS (
    SELECT 0 AS step, '' AS feature, 0::BIGINT AS n_rows, 0::DOUBLE AS node_mse, 0::DOUBLE AS threshold,
           0::BIGINT AS n_left, 0::DOUBLE AS weighted_mse, 0::DOUBLE AS gain, 1 AS gain_rank
    UNION ALL (
        WITH members AS (
            SELECT DISTINCT e.step + 1 AS step, store, week_end
            FROM explained e JOIN tree_values v ON e.step = 0 OR (v.feature = e.feature AND v.x <= e.threshold)
            WHERE e.gain_rank = 1 AND e.step < 2
        ), sides AS (
            SELECT step, feature, count(*) OVER whole AS n_rows, var_pop(y) OVER whole AS node_mse,
                   if(lead(x) OVER low > x, (x + lead(x) OVER low) / 2, NULL) AS threshold,
                   if(threshold IS NULL, NULL, count(*) OVER low) AS n_left,
                   (n_left * var_pop(y) OVER low + (n_rows - n_left) * var_pop(y) OVER high) / n_rows AS weighted_mse
            FROM members JOIN tree_values USING (store, week_end)
            WINDOW whole AS (PARTITION BY feature),
                   low AS (PARTITION BY feature ORDER BY x, store, week_end),
                   high AS (PARTITION BY feature ORDER BY x, store, week_end
                       ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
        ), best AS (
            SELECT * EXCLUDE (least_mse), coalesce(node_mse - weighted_mse, 0) AS gain
            FROM (SELECT *, min(weighted_mse) OVER (PARTITION BY feature) AS least_mse FROM sides)
            WHERE least_mse IS NULL OR weighted_mse <= least_mse * (1 + 1e-9)
            QUALIFY row_number() OVER (PARTITION BY feature ORDER BY threshold) = 1
        )
        SELECT *, row_number() OVER (ORDER BY printf('%.7e', gain)::DOUBLE DESC, feature)::INT FROM best
    )
)
SELECT ['root', 'left'][step] AS node, * EXCLUDE (step) FROM explained WHERE step > 0
