-- Each indicator's first non-null, non-zero observation in payload order, per weekly fetch.
WITH p AS (
    SELECT DISTINCT fetched_on, name, body FROM macro_payloads WHERE kind = 'indicator' AND status = 200
), obs AS (
    SELECT fetched_on, name, o.pos AS pos, o.v AS v
    FROM p, LATERAL (
        SELECT generate_subscripts(arr, 1) AS pos, unnest(arr) AS v
        FROM (SELECT try_cast(json_extract(body, '$[1]') AS JSON[]) AS arr)
    ) AS o
), good AS (
    SELECT fetched_on, name, pos, try_cast(json_extract_string(v, '$.value') AS DOUBLE) AS value,
           try_cast(try_cast(json_extract_string(v, '$.date') AS DOUBLE) AS SMALLINT) AS year
    FROM obs
), firsts AS (
    SELECT *, row_number() OVER (PARTITION BY fetched_on, name ORDER BY pos) AS r
    FROM good WHERE value IS NOT NULL AND value <> 0 AND NOT isnan(value)
)
SELECT fetched_on AS snapshot_date, name AS indicator_name, 'World Bank' AS source,
       round(value, 4)::DECIMAL(16,4) AS value, year, coalesce(year, 0)::SMALLINT AS year_key
FROM firsts WHERE r = 1
