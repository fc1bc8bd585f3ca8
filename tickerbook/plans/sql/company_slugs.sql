-- Fundamentals-site slug per page symbol: lowest-rank exact hit, else lowest-rank hit.
WITH syms AS (
    SELECT DISTINCT regexp_replace(upper(trim(symbol)), '(\.NS|\.BO|:NS|:BO)$', '') AS symbol
    FROM company_pages WHERE upper(trim(symbol)) <> ''
), hits AS (
    SELECT upper(trim(query)) AS symbol, rank,
           regexp_replace(regexp_replace(regexp_replace(regexp_replace(target, '^/?company/', ''),
                          '/consolidated/', '/'), '/consolidated$', ''), '^/+|/+$', '', 'g') AS slug
    FROM search_hits WHERE service = 'company'
), pick AS (
    SELECT DISTINCT ON (symbol) symbol, slug FROM hits ORDER BY symbol, upper(slug) <> symbol, rank, slug
)
SELECT s.symbol, p.slug, p.slug IS NOT NULL AS resolved, coalesce(upper(p.slug) = s.symbol, false) AS exact
FROM syms s LEFT JOIN pick p USING (symbol)
