-- Each store's Fridays from its first to its last, with gaps interpolated.
WITH fridays AS (
    SELECT store, week_end, y FROM panel WHERE isodow(week_end) = 5
), grid AS (
    SELECT store, unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
    FROM fridays
    GROUP BY store
)
SELECT g.store, g.week_end,
       if(a.week_end = g.week_end, a.y, a.y + (b.y - a.y) * (g.week_end - a.week_end) / (b.week_end - a.week_end)) AS y,
       a.week_end <> g.week_end AS is_interpolated
FROM grid g
ASOF JOIN fridays a ON a.store = g.store AND a.week_end <= g.week_end
ASOF JOIN fridays b ON b.store = g.store AND b.week_end >= g.week_end
