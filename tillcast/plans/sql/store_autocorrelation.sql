WITH centred AS (
    SELECT store, row_number() OVER (PARTITION BY store ORDER BY week_end) AS i, y - avg(y) OVER whole AS c,
           count(*) OVER whole AS n,
           if(min(y) OVER whole < max(y) OVER whole, n * var_pop(y) OVER whole, NULL) AS squares
    FROM panel
    WINDOW whole AS (PARTITION BY store)
)
SELECT a.store, (b.i - a.i)::INT AS lag_rows, a.n, if(lag_rows = 0, 1, sum(a.c * b.c) / a.squares) AS acf,
       1.96 / sqrt(a.n) AS band, abs(acf) > band AS is_significant
FROM centred a JOIN centred b ON a.store = b.store AND b.i - a.i BETWEEN 0 AND 60
GROUP BY a.store, lag_rows, a.n, a.squares
