-- Tickers ranked by their latest annualised volatility, highest first, nulls last.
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
), vol AS (
  SELECT date, ticker, close,
         round(stddev_samp(r::DOUBLE / 1000000) OVER (PARTITION BY ticker ORDER BY date, close
               ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) * sqrt(252), 6) AS annualised_volatility_pct
  FROM returns
), latest AS (
  SELECT ticker, date, annualised_volatility_pct,
         row_number() OVER (PARTITION BY ticker ORDER BY date DESC, close DESC) AS rn
  FROM vol
)
SELECT ticker, date, annualised_volatility_pct,
       rank() OVER (ORDER BY annualised_volatility_pct DESC NULLS LAST)::BIGINT AS volatility_rank
FROM latest WHERE rn = 1
