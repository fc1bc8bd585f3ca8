-- Per consolidated fetch: that page when it loaded, else the next standalone fetch after a 404.
WITH p AS (
    SELECT page_id, regexp_replace(upper(trim(symbol)), '(\.NS|\.BO|:NS|:BO)$', '') AS symbol, is_consolidated,
           status, fetched_at
    FROM company_pages WHERE upper(trim(symbol)) <> ''
), nxt AS (
    SELECT c.page_id, c.symbol, c.status,
           (SELECT a.page_id FROM p a WHERE a.symbol = c.symbol AND NOT a.is_consolidated AND a.fetched_at >= c.fetched_at
            ORDER BY a.fetched_at, a.page_id LIMIT 1) AS alone_id
    FROM p c WHERE c.is_consolidated
), j AS (
    SELECT n.*, a.status AS alone_status FROM nxt n LEFT JOIN p a ON a.page_id = n.alone_id
)
SELECT symbol, page_id AS consolidated_page_id,
       CASE WHEN status = 200 THEN page_id WHEN status = 404 AND alone_status = 200 THEN alone_id END AS chosen_page_id,
       CASE WHEN status = 200 THEN true WHEN status = 404 AND alone_status = 200 THEN false END AS is_consolidated,
       NOT (status = 200 OR (status = 404 AND coalesce(alone_status = 200, false))) AS failed
FROM j
