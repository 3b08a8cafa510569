WITH RECURSIVE members AS (
    SELECT DISTINCT store, week_end, y, 1 AS node_id, 0 AS node_depth, NULL::TEXT AS came_by, NULL::DOUBLE AS came_at
    FROM tree_values
    UNION ALL (
        WITH sides AS (
            SELECT node_id, feature, (x + lead(x) OVER low) / 2 AS threshold, count(*) OVER low AS n_left,
                   count(*) OVER high AS n_right,
                   n_left * var_pop(y) OVER low + n_right * var_pop(y) OVER high AS squares
            FROM members JOIN tree_values USING (store, week_end, y)
            WHERE node_depth < 3
            WINDOW whole AS (PARTITION BY node_id),
                   low AS (PARTITION BY node_id, feature ORDER BY x, store, week_end),
                   high AS (PARTITION BY node_id, feature ORDER BY x, store, week_end
                            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
            QUALIFY lead(x) OVER low > x AND least(n_left, n_right) >= 10 AND min(y) OVER whole < max(y) OVER whole
        ), best AS (
            SELECT node_id, feature, threshold
            FROM (SELECT * FROM sides QUALIFY squares <= min(squares) OVER (PARTITION BY node_id) * (1 + 1e-9))
            QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY feature, threshold) = 1
        )
        SELECT store, week_end, y, 2 * node_id + (x > threshold)::INT, node_depth + 1, feature, threshold
        FROM members JOIN tree_values USING (store, week_end, y) JOIN best USING (node_id, feature)
    )
)
SELECT node_id, node_depth, count(*) AS n_rows, avg(y) AS mean_y, var_pop(y) AS node_mse, feature, threshold
FROM members
LEFT JOIN (SELECT DISTINCT node_id // 2 AS node_id, came_by AS feature, came_at AS threshold FROM members)
    USING (node_id)
GROUP BY ALL
