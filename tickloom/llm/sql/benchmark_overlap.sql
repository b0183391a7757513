WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT CAST(id AS VARCHAR) AS item, size, words[place : place + size - 1] AS phrase
    FROM (SELECT *, least(len(words), 13) AS size, unnest(range(1, greatest(len(words) - 11, 2))) AS place
          FROM texts WHERE is_item AND len(words) > 0)
), phrases AS (
    SELECT id, place, list(word) OVER (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts WHERE NOT is_item)
), hits AS (
    SELECT id, count(DISTINCT place) AS n, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT id, item, unnest(range(place, place + size)) AS place
          FROM phrases JOIN windows ON ahead[1] = phrase[1] AND ahead[1 : size] = phrase)
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
