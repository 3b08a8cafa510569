SELECT column_name, count(*) - count(v) AS n_null, n_null / count(*) AS null_share,
       count(DISTINCT store) FILTER (v IS NULL) AS n_stores_affected,
       min(week_end) FILTER (v IS NULL) AS first_null_week, max(week_end) FILTER (v IS NULL) AS last_null_week,
       min(week_end) FILTER (v IS NOT NULL) AS first_value_week,
       max(week_end) FILTER (v IS NOT NULL) AS last_value_week,
       count(DISTINCT week_end) FILTER (v IS NULL) AS n_weeks_affected,
       count(DISTINCT week_end) - count(DISTINCT week_end) FILTER (v IS NOT NULL) AS n_weeks_all_null,
       (SELECT min(week_end) FROM conditions WHERE has_markdown) AS campaign_start
FROM sparse_values
GROUP BY column_name
