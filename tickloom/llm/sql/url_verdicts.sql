WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
judged AS (
    SELECT *,
           (SELECT arg_max({'rule': r.host || r.path, 'verdict': r.verdict}, length(r.host || r.path))
            FROM rules r
            WHERE ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)) AS best,
           regexp_matches(host, '(^|[.@])(ads-track|adult-x|casino-win|free-bets|cheap-pills|spam-farm)'
                                || '\.example\.(com|net|org)\.?(:[0-9]*)?$') AS blocklisted
    FROM urls u)
SELECT page_id, host, path, best.rule AS rule,
       coalesce(best.verdict, if(blocklisted, 'block', 'allow')) AS verdict, blocklisted
FROM judged
