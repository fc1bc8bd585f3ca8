-- First attempt per document classified, then counted per symbol.
WITH first AS (
    SELECT DISTINCT ON (symbol, url) * FROM fetch_attempts ORDER BY symbol, url, attempt_epoch, attempt_id
), o AS (
    SELECT *, CASE WHEN stored AND catalogued THEN 'uploaded' WHEN stored THEN 'failed'
                   WHEN contains(lower(url), 'slowhost.example.in') THEN 'queued' ELSE 'failed' END AS outcome
    FROM first
), c AS (
    SELECT symbol,
           count(*) FILTER (WHERE doc_type = 'annual_report') AS n_annual,
           count(*) FILTER (WHERE doc_type = 'concall') AS n_concall,
           count(*) FILTER (WHERE outcome = 'uploaded') AS n_uploaded,
           count(*) FILTER (WHERE outcome = 'queued') AS n_queued,
           count(*) FILTER (WHERE outcome = 'failed') AS n_failed
    FROM o GROUP BY symbol
)
SELECT *, CASE WHEN n_uploaded = 0 AND n_failed + n_queued > 0 THEN 'failed'
               WHEN n_uploaded > 0 AND n_failed + n_queued > 0 THEN 'partial' ELSE 'success' END AS status
FROM c
