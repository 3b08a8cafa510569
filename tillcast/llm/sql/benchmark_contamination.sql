WITH texts AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, is_item, coalesce(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ), []) AS words
    FROM (SELECT *, false AS is_item FROM documents UNION ALL BY NAME SELECT *, true AS is_item FROM benchmark)
), item_windows AS (
    SELECT item_id, width, words[place:place + width - 1] AS run
    FROM (SELECT *, least(len(words), 10) AS width, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS place
          FROM texts WHERE is_item AND len(words) > 0)
), document_windows AS (
    SELECT doc_id, unnest(list_transform(range(1, len(words) - width + 2),
                                         lambda i: {place: i, run: words[i:i + width - 1]}), max_depth := 2)
    FROM texts, (SELECT DISTINCT width FROM item_windows)
    WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
          FROM document_windows JOIN item_windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
