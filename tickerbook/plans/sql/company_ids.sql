-- Numeric company id and statement id read from the raw page text.
SELECT page_id,
       try_cast(coalesce(nullif(regexp_extract(html, '/api/company/([0-9]+)/', 1), ''),
                         nullif(regexp_extract(html, 'data-company-id="([0-9]+)"', 1), '')) AS BIGINT) AS company_id,
       coalesce(nullif(regexp_extract(html, '/company/actions/([0-9]+)/', 1), ''),
                nullif(regexp_extract(html, '/api/company/([0-9]+)/', 1), ''),
                nullif(regexp_extract(url, '/company/([^/]+)', 1), '')) AS statement_id
FROM company_pages WHERE html IS NOT NULL
