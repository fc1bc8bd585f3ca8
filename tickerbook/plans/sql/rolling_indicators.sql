-- Row-frame indicators per symbol and day over the daily price table: SMA 50/200,
-- Bollinger 20/2, true range and its 14-row mean, 14-row VWAP and on-balance volume.
WITH daily AS (
    {price_daily}
), d AS (
    SELECT symbol, date, open::DOUBLE AS open, high::DOUBLE AS high, low::DOUBLE AS low,
           close::DOUBLE AS close, volume::DOUBLE AS volume,
           lag(close::DOUBLE) OVER (PARTITION BY symbol ORDER BY date) AS prev_close
    FROM daily
), t AS (
    SELECT *,
           greatest(high - low, abs(high - prev_close), abs(low - prev_close)) AS tr,
           (high + low + close) / 3 * volume AS pv,
           coalesce(sign(close - prev_close), 0) * volume AS obv_term
    FROM d
)
SELECT symbol, date,
       CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma_50,
       CASE WHEN count(close) OVER w200 = 200 THEN avg(close) OVER w200 END AS sma_200,
       CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS bb_mid,
       CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 + 2 * stddev_samp(close) OVER w20 END AS bb_upper,
       CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 - 2 * stddev_samp(close) OVER w20 END AS bb_lower,
       tr,
       CASE WHEN count(tr) OVER w14 = 14 THEN avg(tr) OVER w14 END AS atr_14,
       CASE WHEN count(pv) OVER w14 = 14 AND count(volume) OVER w14 = 14 AND sum(volume) OVER w14 <> 0
            THEN sum(pv) OVER w14 / sum(volume) OVER w14 END AS vwap_14,
       CASE WHEN volume IS NOT NULL THEN coalesce(sum(obv_term) OVER wall, 0) END AS obv
FROM t
WINDOW w14 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
       w200 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW),
       wall AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
