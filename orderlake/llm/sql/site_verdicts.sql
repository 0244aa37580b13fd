WITH sites(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, s.host || s.path AS rule, s.verdict
FROM urls u
LEFT JOIN sites s ON ends_with('.' || u.host, '.' || s.host) AND starts_with(u.path, s.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(s.host || s.path) DESC) = 1
