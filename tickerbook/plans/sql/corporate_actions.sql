-- Corporate actions: latest fetch per symbol, ex-date and type; larger value within a fetch.
WITH a AS (
    SELECT regexp_replace(upper(trim(symbol)), '(\.NS|\.BO|:NS|:BO)$', '') AS symbol,
           ex_date AS action_date,
           CASE feed WHEN 'dividends' THEN 'dividend' WHEN 'splits' THEN 'split' END AS action_type,
           CASE WHEN isfinite(value) THEN round(value, 4)::DECIMAL(14,4) END AS value, fetched_at
    FROM action_feed WHERE upper(trim(symbol)) <> ''
), r AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, action_date, action_type
                                 ORDER BY fetched_at DESC, value IS NULL, value DESC) AS rn
    FROM a WHERE action_type IS NOT NULL
)
SELECT symbol, action_date, action_type, value,
       CASE WHEN value IS NULL THEN NULL
            WHEN action_type = 'dividend' THEN 'Dividend ₹' || value::VARCHAR || ' per share'
            ELSE 'Stock split ratio ' || value::VARCHAR END AS notes
FROM r WHERE rn = 1
