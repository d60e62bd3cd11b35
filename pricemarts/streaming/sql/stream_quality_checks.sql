-- The 23 declared checks over the price table after every usable download is merged.
-- NaN is tested through its text, which DuckDB never folds away from Parquet statistics.
WITH rows AS (
  SELECT *,
         coalesce(regexp_matches(bar_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND try_strptime(substr(bar_date, 1, 10), '%Y-%m-%d') IS NOT NULL, false) AS ok_date,
         (open IS NULL OR open::VARCHAR = 'nan') AND (high IS NULL OR high::VARCHAR = 'nan') AND (low IS NULL OR low::VARCHAR = 'nan')
           AND (close IS NULL OR close::VARCHAR = 'nan') AND (volume IS NULL OR volume::VARCHAR = 'nan') AS empty_bar
  FROM vendor_bars
), downloads AS (
  SELECT f.fetch_id, upper(f.symbol) AS ticker, f.start_date, f.end_date, f.fetched_at,
         count(*) FILTER (WHERE r.adj_close::VARCHAR <> 'nan') > 0 AS has_adj_close,
         count(*) FILTER (WHERE NOT r.empty_bar AND (r.volume IS NULL OR r.volume::VARCHAR = 'nan')) > 0 AS has_missing_volume
  FROM fetch_log f JOIN rows r USING (fetch_id)
  WHERE f.status = 'ok'
  GROUP BY ALL
  HAVING count(*) FILTER (WHERE NOT r.ok_date) = 0 AND count(*) FILTER (WHERE NOT r.empty_bar) > 0
), bars AS (
  SELECT fetch_id, upper(symbol) AS ticker, try_strptime(substr(bar_date, 1, 10), '%Y-%m-%d')::DATE AS date,
         CASE WHEN open::VARCHAR <> 'nan' THEN round_even(open * 10000, 0) / 10000 END AS open,
         CASE WHEN high::VARCHAR <> 'nan' THEN round_even(high * 10000, 0) / 10000 END AS high,
         CASE WHEN low::VARCHAR <> 'nan' THEN round_even(low * 10000, 0) / 10000 END AS low,
         CASE WHEN close::VARCHAR <> 'nan' THEN round_even(close * 10000, 0) / 10000 END AS close,
         CASE WHEN adj_close::VARCHAR <> 'nan' THEN round_even(adj_close * 10000, 0) / 10000 END AS adjusted_close,
         CASE WHEN volume::VARCHAR <> 'nan' THEN round_even(volume * 10000, 0) / 10000 END AS volume
  FROM rows WHERE fetch_id IN (SELECT fetch_id FROM downloads) AND NOT empty_bar
), candidates AS (
  SELECT DISTINCT b.fetch_id, b.date, b.ticker,
         b.open::DECIMAL(14,4) AS open, b.high::DECIMAL(14,4) AS high, b.low::DECIMAL(14,4) AS low,
         b.close::DECIMAL(14,4) AS close,
         (CASE WHEN d.has_adj_close THEN b.adjusted_close ELSE b.close END)::DECIMAL(14,4) AS adjusted_close,
         trunc(b.volume)::BIGINT AS volume
  FROM bars b JOIN downloads d USING (fetch_id) WHERE b.close IS NOT NULL
), batch AS (
  SELECT fetch_id, date, ticker, open, high, low, close, adjusted_close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY fetch_id, date, ticker
                                 ORDER BY close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
                                          low DESC NULLS LAST, adjusted_close DESC NULLS LAST,
                                          volume DESC NULLS LAST) AS pick
    FROM candidates) WHERE pick = 1
), merged AS (
  SELECT b.date, b.ticker,
         arg_max(struct_pack(open := b.open, high := b.high, low := b.low, close := b.close,
                             adjusted_close := b.adjusted_close, volume := b.volume,
                             ingested_at := timezone('UTC', d.fetched_at)),
                 (d.fetched_at, b.fetch_id)) AS w
  FROM batch b JOIN downloads d USING (fetch_id) GROUP BY b.date, b.ticker
), flat AS (
  SELECT date, ticker, w.open, w.high, w.low, w.close, w.adjusted_close, w.volume, w.ingested_at FROM merged
), final_table AS (
SELECT date, ticker, open, high, low, close, adjusted_close, volume, ingested_at FROM price_history p
WHERE NOT EXISTS (SELECT 1 FROM flat m WHERE m.date = p.date AND m.ticker = p.ticker)
UNION ALL
SELECT date, ticker, open, high, low, close, adjusted_close, volume, ingested_at FROM flat
),
stg AS (
  SELECT date, upper(trim(ticker)) AS ticker, close, volume, (close * 10000)::HUGEINT AS c
  FROM final_table
  WHERE date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL
), anchored AS (
  SELECT *, first_value(c) OVER (PARTITION BY ticker ORDER BY date, close
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a
  FROM stg
), outside AS (
  SELECT 'raw' AS relation, count(DISTINCT ticker) AS failures FROM final_table
  WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM watchlist WHERE ticker IS NOT NULL)
  UNION ALL
  SELECT 'stg_stock_prices', count(DISTINCT ticker) FROM stg
  WHERE ticker NOT IN (SELECT ticker FROM watchlist WHERE ticker IS NOT NULL)
), checks AS (
  SELECT 'raw' AS relation, 'date' AS column_name, 'not_null' AS check_name,
         count(*) FILTER (WHERE date IS NULL) AS failures FROM final_table
  UNION ALL SELECT 'raw', 'ticker', 'not_null', count(*) FILTER (WHERE ticker IS NULL) FROM final_table
  UNION ALL SELECT 'raw', 'close', 'not_null', count(*) FILTER (WHERE close IS NULL) FROM final_table
  UNION ALL SELECT 'raw', 'volume', 'not_null', count(*) FILTER (WHERE volume IS NULL) FROM final_table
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
