-- Daily returns (6 places, half away from zero) and 30-row statistics of the rounded
-- returns, each ticker's first row dropped; order by date then close.
WITH fact AS (
  SELECT date, upper(trim(ticker)) AS ticker, close, (close * 10000)::HUGEINT AS c
  FROM price_history
  WHERE date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL
), prev AS (
  SELECT *, lag(c) OVER (PARTITION BY ticker ORDER BY date, close) AS p FROM fact
), returns AS (
  SELECT date, ticker, close,
         CASE WHEN p > 0 THEN
           CASE WHEN c - p >= 0 THEN (2 * (c - p) * 100000000 + p) // (2 * p)
                ELSE -((2 * (p - c) * 100000000 + p) // (2 * p)) END END AS r
  FROM prev WHERE p IS NOT NULL
), frames AS (
  SELECT *,
         sum(r) OVER w AS s, count(r) OVER w AS n,
         stddev_samp(r::DOUBLE / 1000000) OVER w AS sd
  FROM returns
  WINDOW w AS (PARTITION BY ticker ORDER BY date, close ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT date, ticker, close,
       (r::DECIMAL(38,0) * 0.000001)::DECIMAL(24,6) AS daily_return_pct,
       round(sd, 6) AS volatility_30d_pct,
       round(sd * sqrt(252), 6) AS annualised_volatility_pct,
       CASE WHEN n > 0 THEN
         ((CASE WHEN s >= 0 THEN (2 * s + n) // (2 * n) ELSE -((2 * -s + n) // (2 * n)) END)::DECIMAL(38,0)
          * 0.000001)::DECIMAL(24,6) END AS avg_return_30d_pct
FROM frames
