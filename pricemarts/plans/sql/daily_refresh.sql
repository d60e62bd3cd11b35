-- NaN is tested through its text, which DuckDB never folds away from Parquet statistics.
-- Stored history with the default one-year refresh batch upserted at 2025-07-01 02:00.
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
), fitting AS (
  SELECT ticker, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM downloads
  WHERE end_date <= DATE '2025-07-01' AND end_date - start_date >= 365 * 1
    AND ticker IN (SELECT ticker FROM watchlist)
  GROUP BY ticker
), window_bars AS (
  SELECT * FROM bars WHERE (fetch_id, ticker) IN (SELECT (fetch_id, ticker) FROM fitting)
    AND date >= DATE '2025-07-01' - 365 * 1 AND date < DATE '2025-07-01'
), candidates AS (
  SELECT DISTINCT b.fetch_id, b.date, b.ticker,
         b.open::DECIMAL(14,4) AS open, b.high::DECIMAL(14,4) AS high, b.low::DECIMAL(14,4) AS low,
         b.close::DECIMAL(14,4) AS close,
         (CASE WHEN d.has_adj_close THEN b.adjusted_close ELSE b.close END)::DECIMAL(14,4) AS adjusted_close,
         trunc(b.volume)::BIGINT AS volume
  FROM window_bars b JOIN downloads d USING (fetch_id) WHERE b.close IS NOT NULL
), batch AS (
  SELECT fetch_id, date, ticker, open, high, low, close, adjusted_close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY fetch_id, date, ticker
                                 ORDER BY close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
                                          low DESC NULLS LAST, adjusted_close DESC NULLS LAST,
                                          volume DESC NULLS LAST) AS pick
    FROM candidates) WHERE pick = 1
), merged AS (
  SELECT date, ticker, open, high, low, close, adjusted_close, volume,
         TIMESTAMP '2025-07-01 02:00:00' AS ingested_at FROM batch
)
SELECT date, ticker, open, high, low, close, adjusted_close, volume, ingested_at FROM price_history p
WHERE NOT EXISTS (SELECT 1 FROM merged m WHERE m.date = p.date AND m.ticker = p.ticker)
UNION ALL
SELECT date, ticker, open, high, low, close, adjusted_close, volume, ingested_at FROM merged
