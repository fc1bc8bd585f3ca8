-- One row per refresh run: status, log status and the sections in seq order.
WITH o AS (
    SELECT DISTINCT ON (seq) * FROM run_outcomes ORDER BY seq
), runs AS (
    SELECT run_id,
           min(regexp_replace(upper(trim(symbol)), '(\.NS|\.BO|:NS|:BO)$', '')) AS symbol,
           min(run_at) AS run_at,
           count(*) FILTER (WHERE ok) AS n_ok, count(*) FILTER (WHERE NOT ok) AS n_failed,
           coalesce(string_agg(section, ',' ORDER BY seq) FILTER (WHERE ok), '') AS modules_ok,
           coalesce(string_agg(section, ',' ORDER BY seq) FILTER (WHERE NOT ok), '') AS modules_failed,
           count(DISTINCT seq) AS n_sections
    FROM o GROUP BY run_id
)
SELECT run_id, symbol, run_at,
       CASE WHEN n_ok > 0 AND n_failed > 0 THEN 'partial' WHEN n_failed > 0 THEN 'failed' ELSE 'success' END AS status,
       CASE WHEN n_ok > 0 AND n_failed > 0 THEN 'warn' WHEN n_failed > 0 THEN 'error' ELSE 'ok' END AS log_status,
       modules_ok, modules_failed, n_sections
FROM runs
