-- Staging rows: complete bars, trimmed upper-case tickers, adjusted close filled from close.
SELECT date, upper(trim(ticker)) AS ticker, open, high, low, close,
       coalesce(adjusted_close, close) AS adjusted_close, volume, ingested_at
FROM price_history
WHERE date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL
