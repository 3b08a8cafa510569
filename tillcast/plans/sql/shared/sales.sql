-- Sales rows with NaN as null.
SELECT * REPLACE (if(isnan(weekly_sales), NULL, weekly_sales) AS weekly_sales) FROM dept_sales
