-- Every source with every kept term, and then every two sources with each other.
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 10
), overall AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (n + 2) // sum(n + 2) OVER (PARTITION BY lang) AS q FROM kept
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, count(doc) AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN words USING (lang, source, term)
    GROUP BY ALL
), shares AS (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p FROM counts
), items AS (
    SELECT one.lang, one.source, 'pair' AS part, other.source AS item,
           coalesce(sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)), 0) AS value
    FROM sources AS one
    JOIN sources AS other ON one.lang = other.lang AND one.source != other.source
    LEFT JOIN shares AS a ON a.lang = one.lang AND a.source = one.source
    LEFT JOIN shares AS b ON b.lang = other.lang AND b.source = other.source AND b.term = a.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares JOIN overall USING (lang, term)
    WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 10
