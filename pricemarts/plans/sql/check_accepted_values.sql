-- Stored ticker values outside the watchlist, compared exactly, with their row counts.
SELECT ticker, count(*)::BIGINT AS row_count
FROM price_history
WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM watchlist WHERE ticker IS NOT NULL)
GROUP BY ticker
