-- Each ticker's returns against those of the market benchmark, over the dates both hold once.
WITH staged AS (
  SELECT date, upper(trim(ticker)) AS ticker, close::DOUBLE AS close
  FROM price_history
  WHERE date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL
), once AS (
  SELECT ticker, date, min(close) AS close FROM staged WHERE close > 0 GROUP BY ALL HAVING count(*) = 1
), shared AS (
  SELECT o.ticker, o.date, o.close AS own, b.close AS market
  FROM once o JOIN once b ON b.date = o.date AND b.ticker = '^XBM'
), moves AS (
  SELECT *, own / lag(own) OVER w - 1 AS r, market / lag(market) OVER w - 1 AS m
  FROM shared WINDOW w AS (PARTITION BY ticker ORDER BY date)
), sums AS (
  SELECT ticker, count(r) AS returns, covar_samp(r, m) AS c, var_samp(r) AS v, var_samp(m) AS mv,
         (arg_max(own, date) / arg_min(own, date)) / (arg_max(market, date) / arg_min(market, date)) AS growth
  FROM moves GROUP BY ticker
)
SELECT t.ticker, coalesce(returns, 0) AS returns,
       CASE WHEN returns > 1 AND mv > 0 THEN c / mv END AS beta,
       CASE WHEN returns > 1 AND mv > 0 AND v > 0 THEN c / sqrt(v) / sqrt(mv) END AS correlation,
       CASE WHEN returns > 0 THEN growth END AS relative_growth
FROM (SELECT DISTINCT ticker FROM staged) t LEFT JOIN sums USING (ticker)
