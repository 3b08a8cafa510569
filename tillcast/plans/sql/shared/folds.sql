-- Five expanding folds over the last 50 train weeks.
SELECT fold, weeks[10 * fold - 61] AS cut_week, weeks[10 * fold - 60] AS first_test_week,
       weeks[10 * fold - 51] AS last_test_week
FROM (
    SELECT list_sort(list(DISTINCT week_end)) AS weeks, unnest(range(1, 6))::INT AS fold
    FROM prepared
    WHERE split = 'train'
)
WHERE len(weeks) > 50
