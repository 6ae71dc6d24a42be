"""DuckDB equivalents of the corpus queries that can be expressed in plain SQL."""

URL_VERDICTS = r"""
WITH sites(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')
), words AS (
    SELECT unnest(['casino', 'poker', 'bets', 'betting', 'adult', 'porn', 'xxx', 'pills', 'viagra', 'ads', 'spam'])
           AS word
), located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), fitting AS (
    SELECT page_id, s.host || s.path AS pattern, s.verdict, true AS is_site
    FROM located l JOIN sites s ON ends_with('.' || l.host, '.' || s.host) AND starts_with(l.path, s.path)
    UNION ALL
    SELECT page_id, '*^' || word || '^', 'block', false
    FROM located JOIN words ON list_contains(regexp_extract_all(lower(host || path), '[a-z0-9]+'), word)
)
SELECT page_id, host, path, if(is_site, pattern, NULL) AS rule, coalesce(verdict, 'allow') AS verdict, pattern
FROM located LEFT JOIN fitting USING (page_id)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY is_site DESC, length(pattern) DESC, pattern DESC) = 1
"""
