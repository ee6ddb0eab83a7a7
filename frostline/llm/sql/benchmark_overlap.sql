WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
),
worded AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
windows AS (
    SELECT CAST(id AS varchar) AS item, least(len(words), 10) AS width, unnest(
        [array_to_string(words[first:first + 9], ' ') FOR first IN range(1, greatest(len(words) - 9, 1) + 1)]
    ) AS wording
    FROM worded
    WHERE kind = 'item' AND len(words) > 0
),
following AS (
    SELECT id, first, list(word) OVER (PARTITION BY id ORDER BY first ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS first FROM worded WHERE kind = 'document')
),
stretches AS (
    SELECT id, first, width, array_to_string(words[1:width], ' ') AS wording
    FROM following JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
),
hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT id, item, unnest(range(first, first + width)) AS place FROM stretches JOIN windows USING (width, wording))
    GROUP BY id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE kind = 'document'
