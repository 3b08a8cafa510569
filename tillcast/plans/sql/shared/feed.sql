-- The conditions feed as delivered, with NaN as null.
SELECT store, week_end, is_holiday,
       if(isnan(COLUMNS(* EXCLUDE (store, week_end, is_holiday))), NULL,
           COLUMNS(* EXCLUDE (store, week_end, is_holiday)))
FROM store_conditions
