WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
          UNION ALL SELECT false, doc_id, text FROM documents)),
windows AS (
    SELECT CAST(id AS VARCHAR) AS item_id, least(len(words), 13) AS length,
           unnest(list_transform(range(1, greatest(len(words) - 11, 2)),
                                 lambda i: array_to_string(words[i:i + 12], ' '))) AS phrase
    FROM texts WHERE is_item AND len(words) > 0),
words AS (
    SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts WHERE NOT is_item),
ahead AS (
    SELECT id, place,
           list(word) OVER (PARTITION BY id ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS following
    FROM words),
phrases AS (
    SELECT id, place, length, array_to_string(following[1:length], ' ') AS phrase
    FROM ahead, (SELECT DISTINCT length FROM windows)),
hits AS (
    SELECT id, item_id, unnest(range(place, place + length)) AS place
    FROM phrases JOIN windows USING (phrase, length))
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id, n_words
