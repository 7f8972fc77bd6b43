WITH parsed AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        regexp_extract(coalesce(url, ''), '://([^#]*)', 1) AS address
    FROM pages
),
sites (site, folder, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
),
patterns AS (
    SELECT pattern,
        replace(replace(replace(pattern, '.', '\.'), '*', '.*'), '^', '(\A|[^a-z0-9]|\z)') AS regex
    FROM unnest([
        '^casino^', '^poker^', '^bets^', '^betting^', '^adult^', '^porn^', '^xxx^',
        '^cheap^pills^', '^viagra^', '^ads^', '^adserver^', '^click^*^track^', '^spam^',
        '^link^farm^', '/wp-login.php^', '/wp-admin/', '/login^', '/cart^', '/checkout^',
        '^sessionid=', '.exe^'
    ]) AS listed (pattern)
),
by_site AS (
    SELECT page_id,
        arg_max(site || folder, length(site || folder)) AS rule,
        arg_max(verdict, length(site || folder)) AS verdict
    FROM parsed JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, folder)
    GROUP BY page_id
),
by_pattern AS (
    SELECT page_id, last(pattern ORDER BY length(pattern), pattern) AS pattern
    FROM parsed JOIN patterns ON regexp_matches(address, regex, 'is')
    WHERE page_id NOT IN (SELECT page_id FROM by_site)
    GROUP BY page_id
)
SELECT page_id, host, path, rule,
    coalesce(verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict,
    pattern
FROM parsed LEFT JOIN by_site USING (page_id) LEFT JOIN by_pattern USING (page_id)
