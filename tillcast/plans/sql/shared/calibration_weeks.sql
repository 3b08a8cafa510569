-- The later half of the validation weeks.
SELECT week_end
FROM (SELECT DISTINCT week_end FROM panel WHERE week_end > '2012-01-02' AND week_end <= '2012-12-31')
QUALIFY row_number() OVER (ORDER BY week_end) > count(*) OVER () // 2
