-- Landed bars projected to symbol (every .NS removed), day and OHLCV, repeats kept.
SELECT replace(symbol, '.NS', '') AS symbol, try_strptime(substr(bar_time, 1, 10), '%Y-%m-%d')::DATE AS date,
       open, high, low, close, volume
FROM price_bars
