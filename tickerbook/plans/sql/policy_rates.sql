-- Policy-rate history: live rates when three or more are readable, else the fallback row;
-- a row is kept when its repo rate differs from the previous row's.
WITH pages AS (
    SELECT DISTINCT fetched_on, status, body FROM macro_payloads WHERE kind = 'policy_page'
), hits AS (
    SELECT fetched_on,
           try_cast(nullif(regexp_extract(b, '(?i)Policy Repo Rate[^0-9]*([0-9]+(?:\.[0-9]+)?)', 1), '') AS DOUBLE) AS repo,
           try_cast(nullif(regexp_extract(b, '(?i)Reverse Repo[^0-9]*([0-9]+(?:\.[0-9]+)?)', 1), '') AS DOUBLE) AS rev,
           try_cast(nullif(regexp_extract(b, '(?i)Standing Deposit Facility[^0-9]*([0-9]+(?:\.[0-9]+)?)', 1), '') AS DOUBLE) AS sdf,
           try_cast(nullif(regexp_extract(b, '(?i)Marginal Standing Facility[^0-9]*([0-9]+(?:\.[0-9]+)?)', 1), '') AS DOUBLE) AS msf,
           try_cast(nullif(regexp_extract(b, '(?i)Cash Reserve Ratio[^0-9]*([0-9]+(?:\.[0-9]+)?)', 1), '') AS DOUBLE) AS crr,
           try_cast(nullif(regexp_extract(b, '(?i)Statutory Liquidity Ratio[^0-9]*([0-9]+(?:\.[0-9]+)?)', 1), '') AS DOUBLE) AS slr
    FROM (SELECT fetched_on, CASE WHEN status = 200 THEN body END AS b FROM pages)
), rows AS (
    SELECT fetched_on AS effective_date,
           (repo IS NOT NULL)::INT + (rev IS NOT NULL)::INT + (sdf IS NOT NULL)::INT + (msf IS NOT NULL)::INT
             + (crr IS NOT NULL)::INT + (slr IS NOT NULL)::INT >= 3 AS live, *
    FROM hits
), typed AS (
    SELECT effective_date,
           (CASE WHEN live THEN repo ELSE 6.00 END)::DECIMAL(6,3) AS repo_rate,
           (CASE WHEN live THEN rev ELSE 3.35 END)::DECIMAL(6,3) AS reverse_repo,
           (CASE WHEN live THEN sdf ELSE 5.75 END)::DECIMAL(6,3) AS sdf_rate,
           (CASE WHEN live THEN msf ELSE 6.25 END)::DECIMAL(6,3) AS msf_rate,
           (CASE WHEN live THEN NULL ELSE 6.25 END)::DECIMAL(6,3) AS bank_rate,
           (CASE WHEN live THEN crr ELSE 4.00 END)::DECIMAL(6,3) AS crr,
           (CASE WHEN live THEN slr ELSE 18.00 END)::DECIMAL(6,3) AS slr,
           CASE WHEN live THEN 'live' ELSE 'fallback' END AS source
    FROM rows
), marked AS (
    SELECT *, lag(repo_rate) OVER (ORDER BY effective_date) AS prev,
           row_number() OVER (ORDER BY effective_date) AS n
    FROM typed
)
SELECT effective_date, repo_rate, reverse_repo, sdf_rate, msf_rate, bank_rate, crr, slr, source
FROM marked WHERE n = 1 OR prev IS DISTINCT FROM repo_rate
