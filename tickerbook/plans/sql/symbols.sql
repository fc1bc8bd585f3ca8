-- Canonical symbol, exchange, currency and feed symbol of every raw ticker.
WITH raw AS (
    SELECT symbol AS raw_symbol FROM price_bars UNION SELECT symbol FROM action_feed
), c AS (
    SELECT raw_symbol, upper(trim(raw_symbol)) AS t FROM raw WHERE raw_symbol IS NOT NULL AND trim(raw_symbol) <> ''
)
SELECT raw_symbol, regexp_replace(t, '(\.NS|\.BO|:NS|:BO)$', '') AS symbol,
       CASE WHEN regexp_matches(t, '(\.BO|:BO)$') THEN 'BSE' ELSE 'NSE' END AS exchange,
       'INR' AS currency,
       CASE WHEN contains(t, '.') THEN t ELSE regexp_replace(t, '(\.NS|\.BO|:NS|:BO)$', '') || '.NS' END AS feed_symbol
FROM c
