-- Fact rows with exact decimal intraday metrics. Prices are scaled to integers in units of
-- 0.0001 and n / d is rounded half away from zero as sign(n) * ((2|n| + d) // 2d), d > 0.
WITH stg AS (
  SELECT date, upper(trim(ticker)) AS ticker, open, high, low, close,
         coalesce(adjusted_close, close) AS adjusted_close, volume
  FROM price_history
  WHERE date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL
), units AS (
  SELECT *, (open * 10000)::HUGEINT AS o, (high * 10000)::HUGEINT AS h,
         (low * 10000)::HUGEINT AS l, (close * 10000)::HUGEINT AS c
  FROM stg
)
SELECT date, ticker, open, high, low, close, adjusted_close, volume,
       (high - low)::DECIMAL(15,4) AS intraday_range,
       ((CASE WHEN h + l >= 0 THEN (2 * (h + l) + 2) // 4 ELSE -((2 * -(h + l) + 2) // 4) END)::DECIMAL(38,0)
         * 0.0001)::DECIMAL(14,4) AS mid_price,
       CASE WHEN o > 0 THEN
         ((CASE WHEN (c - o) >= 0 THEN (2 * (c - o) * 1000000 + o) // (2 * o)
                ELSE -((2 * (o - c) * 1000000 + o) // (2 * o)) END)::DECIMAL(38,0) * 0.0001)::DECIMAL(22,4)
       END AS intraday_return_pct
FROM units
