-- One row per date over all tickers, from each ticker's last written daily bars.
WITH staged AS (
  SELECT date, upper(trim(ticker)) AS ticker, open, high, low, close, volume, ingested_at,
         rank() OVER (PARTITION BY upper(trim(ticker)), date ORDER BY ingested_at DESC) AS place
  FROM price_history WHERE date IS NOT NULL AND ticker IS NOT NULL AND close > 0
), bars AS (
  SELECT * FROM staged WHERE place = 1 QUALIFY count(*) OVER (PARTITION BY ticker, date) = 1
), series AS (
  SELECT date, close, lag(close) OVER w AS previous,
         close * count(*) OVER (w ROWS 89 PRECEDING) > sum(close) OVER (w ROWS 89 PRECEDING) AS above,
         count(*) OVER (w ROWS BETWEEN 251 PRECEDING AND 1 PRECEDING) = 251 AS known,
         max(close) OVER (w ROWS BETWEEN 251 PRECEDING AND 1 PRECEDING) AS highest, min(close) OVER (w ROWS BETWEEN 251 PRECEDING AND 1 PRECEDING) AS lowest
  FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT date, count(*) AS tickers, count(*) FILTER (WHERE close > previous) AS rising, count(*) FILTER (WHERE close < previous) AS falling,
       median((close::DOUBLE / previous::DOUBLE - 1) * 100) AS median_return_pct, count(*) FILTER (WHERE above) AS above_average,
       count(*) FILTER (WHERE known AND close > highest) AS year_highs, count(*) FILTER (WHERE known AND close < lowest) AS year_lows
FROM series GROUP BY date
