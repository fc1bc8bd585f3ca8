-- Analyst estimate snapshots: the row with the largest avg_eps per key (nulls lose).
WITH s AS (
    SELECT regexp_replace(upper(trim(symbol)), '(\.NS|\.BO|:NS|:BO)$', '') AS symbol, snapshot_date, period_code,
           CASE WHEN isfinite(avg_eps) THEN round(avg_eps, 4)::DECIMAL(12,4) END AS avg_eps,
           CASE WHEN isfinite(low_eps) THEN round(low_eps, 4)::DECIMAL(12,4) END AS low_eps,
           CASE WHEN isfinite(high_eps) THEN round(high_eps, 4)::DECIMAL(12,4) END AS high_eps,
           CASE WHEN isfinite(year_ago_eps) THEN round(year_ago_eps, 4)::DECIMAL(12,4) END AS year_ago_eps,
           CASE WHEN isfinite(analyst_count) THEN trunc(analyst_count)::INTEGER END AS analyst_count,
           CASE WHEN isfinite(growth_pct) THEN round(growth_pct, 4)::DECIMAL(12,4) END AS growth_pct
    FROM eps_snapshots WHERE upper(trim(symbol)) <> ''
), r AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, snapshot_date, period_code
                                 ORDER BY avg_eps IS NULL, avg_eps DESC, low_eps DESC, high_eps DESC,
                                          year_ago_eps DESC, analyst_count DESC, growth_pct DESC) AS rn
    FROM s
)
SELECT symbol, snapshot_date, period_code, avg_eps, low_eps, high_eps, year_ago_eps, analyst_count, growth_pct
FROM r WHERE rn = 1
