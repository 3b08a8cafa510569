WITH RECURSIVE sets AS (
    SELECT doc_id, if(len(words) > 0, list_distinct(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1), lambda i: list_aggregate(words[i:i + 4], 'string_agg', ' ')
    )), []) AS shingles
    FROM (SELECT doc_id, regexp_extract_all(
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
          ) AS words FROM documents)
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM sets
    UNION
    SELECT reach.doc_id, other FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, len(shingles) AS n_shingles, min(reached) AS component_id, count(*) AS component_size
FROM sets JOIN reach USING (doc_id)
GROUP BY ALL
