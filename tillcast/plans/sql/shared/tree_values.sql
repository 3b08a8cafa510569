-- One row per train store-week and feature of the baseline tree.
SELECT store, week_end, y, feature, x
FROM (
    SELECT store, week_end, y,
           coalesce(COLUMNS('^(lag|rolling|cal)_|_of_|^(store_code|temperature|fuel_price|cpi|unemployment)$'),
               0)::DOUBLE
    FROM feature_rows
    WHERE split = 'train'
) UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (store, week_end, y))))
