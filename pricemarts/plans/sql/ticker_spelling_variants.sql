-- Normalised tickers reached from two or more distinct stored spellings.
WITH rows AS (
  SELECT upper(trim(ticker)) AS norm, ticker, date FROM price_history WHERE ticker IS NOT NULL
), spellings AS (
  SELECT norm, list_sort(list(DISTINCT ticker)) AS spellings, count(*)::BIGINT AS row_count
  FROM rows GROUP BY norm HAVING count(DISTINCT ticker) >= 2
), shared AS (
  SELECT norm, count(*)::BIGINT AS shared_dates FROM (
    SELECT norm, date FROM rows GROUP BY norm, date HAVING count(DISTINCT ticker) > 1) GROUP BY norm
)
SELECT s.norm AS ticker, s.spellings, s.row_count, coalesce(h.shared_dates, 0)::BIGINT AS shared_dates
FROM spellings s LEFT JOIN shared h USING (norm)
