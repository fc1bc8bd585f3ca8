-- Per company: error and beat rate of estimated against reported EPS.
WITH eh AS (
    {earnings_history}
)
SELECT symbol, count(*) AS n,
       avg(abs(eps_actual::DOUBLE - eps_estimate::DOUBLE)) AS mean_abs_error,
       avg(CASE WHEN eps_estimate <> 0
                THEN abs(eps_actual::DOUBLE - eps_estimate::DOUBLE) / abs(eps_estimate::DOUBLE) * 100 END)
           AS mean_abs_pct_error,
       avg(CASE WHEN eps_actual >= eps_estimate THEN 1.0 ELSE 0.0 END) AS beat_rate
FROM eh WHERE eps_actual IS NOT NULL AND eps_estimate IS NOT NULL
GROUP BY symbol
