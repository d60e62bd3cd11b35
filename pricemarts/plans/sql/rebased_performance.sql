-- Base 100 at each ticker's first row within the last 12 months of the latest date.
WITH fact AS (
  SELECT date, upper(trim(ticker)) AS ticker, close, (close * 10000)::HUGEINT AS c
  FROM price_history
  WHERE date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL
), kept AS (
  SELECT * FROM fact WHERE date >= (SELECT max(date) FROM fact) - INTERVAL 12 MONTH
), anchored AS (
  SELECT *, first_value(close) OVER w AS anchor_close, first_value(c) OVER w AS a
  FROM kept
  WINDOW w AS (PARTITION BY ticker ORDER BY date, close ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT date, ticker, close, anchor_close,
       CASE WHEN a > 0 THEN (((2 * c * 1000000 + a) // (2 * a))::DECIMAL(38,0) * 0.0001)::DECIMAL(22,4) END
         AS indexed_performance
FROM anchored
