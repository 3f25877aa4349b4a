WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), terms(term, weight) AS (
    -- Strict terms have no weight.
    SELECT unnest(split('cialis hentai keygen porn porno viagra warez xxx', ' ')), NULL::DOUBLE
    UNION ALL SELECT unnest(split('adult bets betting casino escort jackpot nude pills spam', ' ')), 1.5
    UNION ALL SELECT unnest(split('ads bet cams cheap crack loan poker sex slots track', ' ')), 1
    UNION ALL SELECT unnest(split('bonus buy click farm free hot live win x', ' ')), 0.5
), parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           regexp_extract_all(lower(url_decode(url)), '\pL+') AS words
    FROM pages
), judged AS (
    SELECT *,
           (SELECT arg_max({'name': r.host || r.path, 'verdict': r.verdict}, length(r.host || r.path))
            FROM rules r
            WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)) AS fit
    FROM parsed p, LATERAL (
        SELECT coalesce(list(term ORDER BY term) FILTER (weight ISNULL), []) AS strict_terms,
               coalesce(list(term ORDER BY term) FILTER (weight NOTNULL), []) AS soft_terms,
               coalesce(sum(weight), 0) AS soft_weight
        FROM terms WHERE list_contains(p.words, term))
)
SELECT page_id, host, path, fit.name AS rule,
       coalesce(fit.verdict, if(len(strict_terms) > 0 OR soft_weight >= 2, 'block', 'allow')) AS verdict,
       strict_terms, soft_terms, soft_weight
FROM judged
