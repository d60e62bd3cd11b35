-- Watchlist tickers without a staged bar on the latest staged date.
WITH stg AS (
  SELECT date, upper(trim(ticker)) AS ticker FROM price_history
  WHERE date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL
), per AS (
  SELECT ticker, max(date) AS last_date, count(*) AS bars FROM stg GROUP BY ticker
)
SELECT w.ticker, p.last_date, coalesce(p.bars, 0)::BIGINT AS bars
FROM (SELECT DISTINCT ticker FROM watchlist) w LEFT JOIN per p USING (ticker)
WHERE p.last_date IS NULL OR p.last_date <> (SELECT max(date) FROM stg)
