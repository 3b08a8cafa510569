-- One row of conditions per store-week.
SELECT DISTINCT *, coalesce(markdown1, markdown2, markdown3, markdown4, markdown5) IS NOT NULL AS has_markdown
FROM feed
