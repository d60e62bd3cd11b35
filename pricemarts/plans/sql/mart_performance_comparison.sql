-- Close rebased to 100 at each ticker's first row (order by date then close), cumulative
-- return, each rounded half away from zero to 4 places; daily rank by close / anchor,
-- highest first, nulls first.
WITH fact AS (
  SELECT date, upper(trim(ticker)) AS ticker, close, (close * 10000)::HUGEINT AS c
  FROM price_history
  WHERE date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL
), anchored AS (
  SELECT *, first_value(close) OVER w AS anchor_close, first_value(c) OVER w AS a
  FROM fact
  WINDOW w AS (PARTITION BY ticker ORDER BY date, close ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), parts AS (
  SELECT *, c * 1000000 AS n_idx, (c - a) * 1000000 AS n_cum FROM anchored
)
SELECT date, ticker, close, anchor_close,
       CASE WHEN a > 0 THEN
         ((CASE WHEN n_idx >= 0 THEN (2 * n_idx + a) // (2 * a) ELSE -((2 * -n_idx + a) // (2 * a)) END)
          ::DECIMAL(38,0) * 0.0001)::DECIMAL(22,4) END AS indexed_performance,
       CASE WHEN a > 0 THEN
         ((CASE WHEN n_cum >= 0 THEN (2 * n_cum + a) // (2 * a) ELSE -((2 * -n_cum + a) // (2 * a)) END)
          ::DECIMAL(38,0) * 0.0001)::DECIMAL(22,4) END AS cumulative_return_pct,
       rank() OVER (PARTITION BY date ORDER BY CASE WHEN a <> 0 THEN c::DOUBLE / a END DESC NULLS FIRST)::BIGINT
         AS rank_on_date
FROM parts
