-- Per run and instrument: last close, change against the bar before, direction; first run per date wins.
-- Rounding is half-up on the shortest decimal form of each double.
WITH bars AS (
    SELECT DISTINCT run_at, instrument, asset_class, bar_date, CASE WHEN isfinite(close) THEN close END AS close
    FROM market_feed
), ordered AS (
    SELECT *, lag(close) OVER (PARTITION BY run_at, instrument ORDER BY bar_date, close NULLS FIRST) AS prev,
           row_number() OVER (PARTITION BY run_at, instrument ORDER BY bar_date DESC, close DESC NULLS LAST) AS n
    FROM bars
), snap AS (
    SELECT CASE WHEN asset_class = 'index' THEN 'market_indices'
                WHEN asset_class IN ('fx', 'commodity') THEN 'forex_commodities' END AS table_name,
           (timezone('UTC', run_at) + INTERVAL 330 MINUTE)::DATE AS snapshot_date, instrument, run_at,
           round(close::VARCHAR::DECIMAL(38,10), 2)::DOUBLE AS price,
           CASE WHEN prev IS NOT NULL AND prev <> 0 AND close IS NOT NULL
                THEN round(((round(close::VARCHAR::DECIMAL(38,10), 2)::DOUBLE / prev - 1) * 100)::VARCHAR::DECIMAL(38,10), 2)
           END AS change
    FROM ordered WHERE n = 1
), first_run AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, snapshot_date, instrument ORDER BY run_at) AS k
    FROM snap WHERE table_name IS NOT NULL
)
SELECT table_name, snapshot_date, instrument, price::DECIMAL(16,6) AS last_price, change::DECIMAL(8,4) AS change_pct,
       CASE WHEN change > 0 THEN '^' WHEN change <= 0 THEN 'v' END AS direction
FROM first_run WHERE k = 1
