-- Rows where 'sma_7d > sma_30d' flips from the previous row, both with a full 30-row frame.
WITH fact AS (
  SELECT date, upper(trim(ticker)) AS ticker, close, (close * 10000)::HUGEINT AS c
  FROM price_history
  WHERE date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL
), frames AS (
  SELECT date, ticker, close,
         sum(c) OVER (PARTITION BY ticker ORDER BY date, close ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7,
         count(c) OVER (PARTITION BY ticker ORDER BY date, close ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n7,
         sum(c) OVER (PARTITION BY ticker ORDER BY date, close ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS s30,
         count(c) OVER (PARTITION BY ticker ORDER BY date, close ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS n30
  FROM fact
), ma AS (
  SELECT date, ticker, close,
         (((2 * s7 + n7) // (2 * n7))::DECIMAL(38,0) * 0.0001)::DECIMAL(14,4) AS sma_7d,
         (((2 * s30 + n30) // (2 * n30))::DECIMAL(38,0) * 0.0001)::DECIMAL(14,4) AS sma_30d,
         n30 = 30 AS warm
  FROM frames
), marked AS (
  SELECT *, sma_7d > sma_30d AS above,
         lag(warm) OVER (PARTITION BY ticker ORDER BY date, close) AS prev_warm,
         lag(sma_7d > sma_30d) OVER (PARTITION BY ticker ORDER BY date, close) AS prev_above
  FROM ma
)
SELECT date, ticker, CASE WHEN above THEN 'up' ELSE 'down' END AS direction, sma_7d, sma_30d
FROM marked WHERE warm AND prev_warm AND above <> prev_above
