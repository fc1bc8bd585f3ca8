-- Rows before and after removing repeats that agree on key and data columns.
SELECT table_name, rows_before, rows_after, rows_before - rows_after AS rows_removed FROM (
SELECT 'eps_snapshots' AS table_name, count(*) AS rows_before,
       (SELECT count(*) FROM (SELECT DISTINCT symbol, snapshot_date, period_code, avg_eps, analyst_count FROM eps_snapshots)) AS rows_after
FROM eps_snapshots
UNION ALL
SELECT 'market_feed', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT run_at, instrument, bar_date, close FROM market_feed)) FROM market_feed
UNION ALL
SELECT 'run_outcomes', count(*), (SELECT count(DISTINCT seq) FROM run_outcomes) FROM run_outcomes
UNION ALL
SELECT 'price_bars', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT fetch_id, symbol, bar_time, close FROM price_bars)) FROM price_bars
)
