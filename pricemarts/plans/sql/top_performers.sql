-- Leaderboard on the latest date: performance and return rounded again to 2 places,
-- position by rounded performance (nulls first), then rank, then ticker.
WITH fact AS (
  SELECT date, upper(trim(ticker)) AS ticker, close, (close * 10000)::HUGEINT AS c
  FROM price_history
  WHERE date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL
), anchored AS (
  SELECT *, first_value(c) OVER (PARTITION BY ticker ORDER BY date, close
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a
  FROM fact
), perf AS (
  SELECT date, ticker,
         CASE WHEN a > 0 THEN (2 * c * 1000000 + a) // (2 * a) END AS idx4,
         CASE WHEN a > 0 THEN
           CASE WHEN c >= a THEN (2 * (c - a) * 1000000 + a) // (2 * a)
                ELSE -((2 * (a - c) * 1000000 + a) // (2 * a)) END END AS cum4,
         rank() OVER (PARTITION BY date ORDER BY CASE WHEN a <> 0 THEN c::DOUBLE / a END DESC NULLS FIRST)
           AS rank_on_date
  FROM anchored
), board AS (
  SELECT ticker,
         ((CASE WHEN idx4 >= 0 THEN (2 * idx4 + 100) // 200 ELSE -((2 * -idx4 + 100) // 200) END)
          ::DECIMAL(38,0) * 0.01)::DECIMAL(21,2) AS indexed_performance,
         ((CASE WHEN cum4 >= 0 THEN (2 * cum4 + 100) // 200 ELSE -((2 * -cum4 + 100) // 200) END)
          ::DECIMAL(38,0) * 0.01)::DECIMAL(21,2) AS total_return_pct,
         rank_on_date::BIGINT AS performance_rank
  FROM perf WHERE date = (SELECT max(date) FROM perf)
)
SELECT *, row_number() OVER (ORDER BY indexed_performance DESC NULLS FIRST, performance_rank, ticker)::BIGINT
          AS position
FROM board
