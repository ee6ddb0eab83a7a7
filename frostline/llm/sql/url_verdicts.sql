WITH rules (verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
),
no_prose (host, path) AS (
    VALUES ('ads.*.*', ''), ('adserver*.*', ''), ('tracking.*.*', ''), ('*', '/*wp-admin/'), ('*', '/*login.php'),
        ('*', '/cart/'), ('*', '/*/cart/'), ('*', '/*tag/*/page/'), ('*', '/*calendar/????/??/'),
        ('*', '/*sitemap*.xml'), ('*', '/*.min.js'), ('*', '/*.min.css')
),
addresses AS (
    SELECT page_id, split_part(split_part(if(contains(url, '://'), url[strpos(url, '://') + 3:], ''), '#', 1), '?', 1) AS address
    FROM pages
),
parts AS (
    SELECT
        page_id,
        translate(split_part(address, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        address[length(split_part(address, '/', 1)) + 1:] AS path
    FROM addresses
)
SELECT
    page_id, parts.host, parts.path, rules.host || rules.path AS rule,
    coalesce(verdict, if(no_prose.host IS NULL, 'allow', 'block')) AS verdict,
    if(rules.host IS NULL, no_prose.host || no_prose.path, NULL) AS fallback_rule
FROM parts
LEFT JOIN rules ON ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)
LEFT JOIN no_prose ON ('.' || parts.host) GLOB ('*.' || no_prose.host) AND parts.path GLOB (no_prose.path || '*')
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC, length(fallback_rule) DESC) = 1
