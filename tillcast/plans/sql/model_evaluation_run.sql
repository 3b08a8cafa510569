WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY run_id, store, week_end) AS n_here,
           count(DISTINCT model_name) OVER (PARTITION BY run_id) AS n_models
    FROM scored
), weighted AS (
    SELECT run_id, model_name, y, e, is_holiday, unnest([1, 5]) AS holiday_weight FROM counted WHERE n_here = n_models
), errors AS (
    SELECT run_id, model_name, holiday_weight, count(*) AS n,
           sum(if(is_holiday, holiday_weight, 1) * e) / sum(if(is_holiday, holiday_weight, 1)) AS wmae,
           sum(if(is_holiday, holiday_weight, 1) * e / (abs(y) + 1e-8)) / sum(if(is_holiday, holiday_weight, 1)) AS wmape
    FROM weighted
    GROUP BY ALL
)
SELECT *, 1 - wmae / nullif(max(wmae) FILTER (model_name = 'naive') OVER contest, 0) AS gain_over_naive,
       (row_number() OVER (contest ORDER BY printf('%.9e', wmae)::DOUBLE, model_name))::INT AS model_rank
FROM errors
WINDOW contest AS (PARTITION BY run_id, holiday_weight)
