-- Leaderboard over the last 12 months: anchored at each ticker's first row in range,
-- performance rounded to 2 places from the 4-place value, return rounded straight to 2.
WITH fact AS (
  SELECT date, upper(trim(ticker)) AS ticker, close, (close * 10000)::HUGEINT AS c
  FROM price_history
  WHERE date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL
), kept AS (
  SELECT * FROM fact WHERE date >= (SELECT max(date) FROM fact) - INTERVAL 12 MONTH
), anchored AS (
  SELECT *, first_value(c) OVER (PARTITION BY ticker ORDER BY date, close
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a
  FROM kept
), latest AS (
  SELECT ticker, c, a,
         CASE WHEN a > 0 THEN (2 * c * 1000000 + a) // (2 * a) END AS idx4,
         CASE WHEN a > 0 THEN
           CASE WHEN c >= a THEN (2 * (c - a) * 10000 + a) // (2 * a)
                ELSE -((2 * (a - c) * 10000 + a) // (2 * a)) END END AS ret2
  FROM anchored WHERE date = (SELECT max(date) FROM kept)
), board AS (
  SELECT ticker,
         (((2 * idx4 + 100) // 200)::DECIMAL(38,0) * 0.01)::DECIMAL(21,2) AS indexed_performance,
         (ret2::DECIMAL(38,0) * 0.01)::DECIMAL(21,2) AS total_return_pct,
         rank() OVER (ORDER BY CASE WHEN a <> 0 THEN c::DOUBLE / a END DESC NULLS FIRST)::BIGINT
           AS performance_rank
  FROM latest
)
SELECT *, row_number() OVER (ORDER BY indexed_performance DESC NULLS FIRST, performance_rank, ticker)::BIGINT
          AS position
FROM board
