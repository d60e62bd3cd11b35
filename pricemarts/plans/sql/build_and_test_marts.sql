-- The 23 declared checks: not-null counts per relation and column, and distinct ticker
-- values outside the watchlist (exact comparison) for raw, staging and fact.
WITH stg AS (
  SELECT date, upper(trim(ticker)) AS ticker, close, volume, (close * 10000)::HUGEINT AS c
  FROM price_history
  WHERE date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL
), anchored AS (
  SELECT *, first_value(c) OVER (PARTITION BY ticker ORDER BY date, close
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a
  FROM stg
), outside AS (
  SELECT 'raw' AS relation, count(DISTINCT ticker) AS failures FROM price_history
  WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM watchlist WHERE ticker IS NOT NULL)
  UNION ALL
  SELECT 'stg_stock_prices', count(DISTINCT ticker) FROM stg
  WHERE ticker NOT IN (SELECT ticker FROM watchlist WHERE ticker IS NOT NULL)
), checks AS (
  SELECT 'raw' AS relation, 'date' AS column_name, 'not_null' AS check_name,
         count(*) FILTER (WHERE date IS NULL) AS failures FROM price_history
  UNION ALL SELECT 'raw', 'ticker', 'not_null', count(*) FILTER (WHERE ticker IS NULL) FROM price_history
  UNION ALL SELECT 'raw', 'close', 'not_null', count(*) FILTER (WHERE close IS NULL) FROM price_history
  UNION ALL SELECT 'raw', 'volume', 'not_null', count(*) FILTER (WHERE volume IS NULL) FROM price_history
  UNION ALL SELECT 'raw', 'ticker', 'accepted_values', failures FROM outside WHERE relation = 'raw'
  UNION ALL SELECT r, col, 'not_null', n FROM (
    SELECT unnest(['stg_stock_prices', 'fact_stock_prices']) AS r) rel,
    (SELECT 'date' AS col, 0 AS n UNION ALL SELECT 'ticker', 0 UNION ALL SELECT 'close', 0
     UNION ALL SELECT 'volume', count(*) FILTER (WHERE volume IS NULL) FROM stg) cols
  UNION ALL SELECT unnest(['stg_stock_prices', 'fact_stock_prices']), 'ticker', 'accepted_values',
                   (SELECT failures FROM outside WHERE relation = 'stg_stock_prices')
  UNION ALL SELECT 'mart_moving_averages', unnest(['date', 'ticker', 'close']), 'not_null', 0
  UNION ALL SELECT 'mart_volatility', unnest(['date', 'ticker']), 'not_null', 0
  UNION ALL SELECT 'mart_performance_comparison', unnest(['date', 'ticker']), 'not_null', 0
  UNION ALL SELECT 'mart_performance_comparison', 'indexed_performance', 'not_null',
                   count(*) FILTER (WHERE a = 0) FROM anchored
)
SELECT relation, column_name, check_name, failures::BIGINT AS failures, failures = 0 AS passed FROM checks
