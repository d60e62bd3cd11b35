-- Close beside its 30-row moving average over each ticker's full history.
WITH fact AS (
  SELECT date, upper(trim(ticker)) AS ticker, close, (close * 10000)::HUGEINT AS c
  FROM price_history
  WHERE date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL
), frames AS (
  SELECT date, ticker, close,
         sum(c) OVER w AS s30, count(c) OVER w AS n30
  FROM fact
  WINDOW w AS (PARTITION BY ticker ORDER BY date, close ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT date, ticker, close, (((2 * s30 + n30) // (2 * n30))::DECIMAL(38,0) * 0.0001)::DECIMAL(14,4) AS sma_30d
FROM frames
