-- (date, ticker) keys held by more than one staging row.
SELECT date, upper(trim(ticker)) AS ticker, count(*)::BIGINT AS row_count
FROM price_history
WHERE date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
