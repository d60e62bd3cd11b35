-- Close and volume from the latest date minus 12 calendar months (day clamped to month end).
WITH fact AS (
  SELECT date, upper(trim(ticker)) AS ticker, close, volume FROM price_history
  WHERE date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL
)
SELECT ticker, date, close, volume FROM fact
WHERE date >= (SELECT max(date) FROM fact) - INTERVAL 12 MONTH
