-- Distinct (ticker, close, date) groups of the fact rows with their least date.
SELECT upper(trim(ticker)) AS ticker, close, date, min(date) AS first_date
FROM price_history
WHERE date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL
GROUP BY 1, 2, 3
