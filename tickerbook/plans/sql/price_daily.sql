-- Daily price table: per canonical symbol and day, the bar of the earliest fetch.
WITH bars AS (
    SELECT regexp_replace(upper(trim(symbol)), '(\.NS|\.BO|:NS|:BO)$', '') AS symbol,
           try_strptime(substr(bar_time, 1, 10), '%Y-%m-%d')::DATE AS date,
           fetched_at, fetch_id,
           CASE WHEN isfinite(open) THEN open END AS open,
           CASE WHEN isfinite(high) THEN high END AS high,
           CASE WHEN isfinite(low) THEN low END AS low,
           CASE WHEN isfinite(close) THEN close END AS close,
           CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close,
           CASE WHEN isfinite(volume) THEN volume END AS volume
    FROM price_bars
    WHERE upper(trim(symbol)) <> ''
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, date
                                 ORDER BY fetched_at, fetch_id, close NULLS LAST, open NULLS LAST,
                                          high NULLS LAST, low NULLS LAST, adj_close NULLS LAST,
                                          volume NULLS LAST) AS rn
    FROM bars WHERE date IS NOT NULL
)
SELECT symbol, date,
       round(open, 4)::DECIMAL(14,4) AS open, round(high, 4)::DECIMAL(14,4) AS high,
       round(low, 4)::DECIMAL(14,4) AS low, round(close, 4)::DECIMAL(14,4) AS close,
       round(adj_close, 4)::DECIMAL(14,4) AS adj_close, trunc(volume)::BIGINT AS volume
FROM ranked WHERE rn = 1
