WITH train AS (SELECT * FROM panel WHERE week_end <= '2012-01-02')
SELECT store, count(y) AS n_train, n_train > 0 AS has_history,
       coalesce(avg(y), (SELECT avg(y) FROM train)) AS store_encoded
FROM (SELECT DISTINCT store FROM both_sources) LEFT JOIN train USING (store)
GROUP BY store
