-- Rows whose intraday range exceeds twice the exact mean range of the 30 rows before.
WITH fact AS (
  SELECT date, upper(trim(ticker)) AS ticker, close, high - low AS intraday_range,
         ((high - low) * 10000)::HUGEINT AS r
  FROM price_history
  WHERE date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL
), frames AS (
  SELECT *, sum(r) OVER w AS s, count(r) OVER w AS n
  FROM fact
  WINDOW w AS (PARTITION BY ticker ORDER BY date, close, intraday_range ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT date, ticker, intraday_range::DECIMAL(15,4) AS intraday_range,
       ((CASE WHEN s >= 0 THEN (2 * s + n) // (2 * n) ELSE -((2 * -s + n) // (2 * n)) END)::DECIMAL(38,0)
        * 0.0001)::DECIMAL(15,4) AS prior_mean_range
FROM frames
WHERE r IS NOT NULL AND n > 0 AND r * n > 2 * s
