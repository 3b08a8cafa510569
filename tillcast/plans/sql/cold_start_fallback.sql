WITH levels AS (
    SELECT r.*, EXISTS (SELECT 1 FROM cells c WHERE c.store = r.store AND c.dept = r.dept) AS has_history,
           r.store IN (SELECT store FROM cells) AS store_has_history,
           (SELECT avg(y) FROM cells c WHERE c.dept = r.dept) AS by_dept,
           (SELECT avg(y) FROM cells JOIN stores t USING (store) WHERE t.store_type = s.store_type) AS by_type,
           (SELECT avg(y) FROM cells) AS overall
    FROM (SELECT store, dept, count(DISTINCT week_end) AS n_weeks FROM dept_requests GROUP BY ALL) r
    LEFT JOIN stores s USING (store)
)
SELECT store, dept, n_weeks, has_history, store_has_history,
       CASE WHEN has_history THEN NULL
            WHEN by_dept IS NOT NULL THEN 'dept'
            WHEN by_type IS NOT NULL THEN 'store_type'
            WHEN overall IS NOT NULL THEN 'overall' END AS fallback_source,
       if(has_history, NULL, coalesce(by_dept, by_type, overall)) AS fallback_sales
FROM levels
