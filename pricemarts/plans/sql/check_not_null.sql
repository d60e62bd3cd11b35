-- Null rows per checked column of the stored table.
SELECT column_name, null_rows::BIGINT AS null_rows, null_rows = 0 AS passed FROM (
  SELECT 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS null_rows FROM price_history
  UNION ALL SELECT 'ticker', count(*) FILTER (WHERE ticker IS NULL) FROM price_history
  UNION ALL SELECT 'close', count(*) FILTER (WHERE close IS NULL) FROM price_history
  UNION ALL SELECT 'volume', count(*) FILTER (WHERE volume IS NULL) FROM price_history)
