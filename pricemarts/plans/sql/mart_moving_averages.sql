-- 7/30/90-row moving averages of close per ticker, ordered by date then close (rows tied on
-- both are interchangeable), exact means rounded half away from zero to 4 places.
WITH fact AS (
  SELECT date, upper(trim(ticker)) AS ticker, close, (close * 10000)::HUGEINT AS c
  FROM price_history
  WHERE date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL
), frames AS (
  SELECT date, ticker, close,
         sum(c) OVER (PARTITION BY ticker ORDER BY date, close ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7,
         count(c) OVER (PARTITION BY ticker ORDER BY date, close ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n7,
         sum(c) OVER (PARTITION BY ticker ORDER BY date, close ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS s30,
         count(c) OVER (PARTITION BY ticker ORDER BY date, close ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS n30,
         sum(c) OVER (PARTITION BY ticker ORDER BY date, close ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS s90,
         count(c) OVER (PARTITION BY ticker ORDER BY date, close ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS n90
  FROM fact
)
SELECT date, ticker, close,
       (((2 * s7 + n7) // (2 * n7))::DECIMAL(38,0) * 0.0001)::DECIMAL(14,4) AS sma_7d,
       (((2 * s30 + n30) // (2 * n30))::DECIMAL(38,0) * 0.0001)::DECIMAL(14,4) AS sma_30d,
       (((2 * s90 + n90) // (2 * n90))::DECIMAL(38,0) * 0.0001)::DECIMAL(14,4) AS sma_90d,
       n30::BIGINT AS window_30d_rows
FROM frames
