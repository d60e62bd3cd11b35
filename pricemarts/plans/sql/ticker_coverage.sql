-- Span, bar count, distinct dates and largest calendar gap per staged ticker.
WITH stg AS (
  SELECT date, upper(trim(ticker)) AS ticker FROM price_history
  WHERE date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL
), days AS (
  SELECT ticker, date, count(*) AS n FROM stg GROUP BY 1, 2
), gaps AS (
  SELECT *, date - lag(date) OVER (PARTITION BY ticker ORDER BY date) AS gap FROM days
)
SELECT ticker, min(date) AS first_date, max(date) AS last_date, sum(n)::BIGINT AS bars,
       count(*)::BIGINT AS distinct_dates, max(gap)::INTEGER AS max_gap_days
FROM gaps GROUP BY ticker
