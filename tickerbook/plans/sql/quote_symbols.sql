-- Quote-feed symbol per company: live ticker, else the best .NS then .BO equity hit, else the ticker.
WITH bases AS (
    SELECT DISTINCT regexp_replace(upper(trim(symbol)), '(\.NS|\.BO|:NS|:BO)$', '') AS symbol
    FROM company_pages WHERE upper(trim(symbol)) <> ''
), live AS (
    SELECT DISTINCT CASE WHEN contains(upper(trim(symbol)), '.') THEN upper(trim(symbol))
                         ELSE upper(trim(symbol)) || '.NS' END AS ticker
    FROM price_bars WHERE isfinite(close)
), hits AS (
    SELECT upper(trim(query)) AS symbol, rank, target,
           CASE WHEN ends_with(target, '.NS') THEN 2 WHEN ends_with(target, '.BO') THEN 3 END AS tier
    FROM search_hits WHERE service = 'quote' AND quote_type = 'EQUITY'
), best AS (
    SELECT DISTINCT ON (symbol) symbol, target, tier FROM hits WHERE tier IS NOT NULL ORDER BY symbol, tier, rank, target
)
SELECT b.symbol,
       CASE WHEN l.ticker IS NOT NULL THEN b.symbol || '.NS' WHEN h.target IS NOT NULL THEN h.target
            ELSE b.symbol || '.NS' END AS quote_symbol,
       (CASE WHEN l.ticker IS NOT NULL THEN 1 WHEN h.target IS NOT NULL THEN h.tier ELSE 4 END)::INTEGER AS tier
FROM bases b LEFT JOIN live l ON l.ticker = b.symbol || '.NS' LEFT JOIN best h ON h.symbol = b.symbol
