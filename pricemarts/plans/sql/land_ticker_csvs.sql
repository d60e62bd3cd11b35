-- NaN is tested through its text, which DuckDB never folds away from Parquet statistics.
-- CSV lines of each ticker's latest usable download: header, then one line per bar by date.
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
), latest AS (
  SELECT ticker, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM downloads GROUP BY ticker
), latest_bars AS (
  SELECT * FROM bars WHERE (fetch_id, ticker) IN (SELECT (fetch_id, ticker) FROM latest)
), lines AS (
  SELECT replace(b.ticker, '-', '_') || '.csv' AS file_name, b.date, d.has_adj_close,
         concat_ws(',', strftime(b.date, '%Y-%m-%d'),
                   coalesce(b.open::VARCHAR, ''), coalesce(b.high::VARCHAR, ''), coalesce(b.low::VARCHAR, ''),
                   coalesce(b.close::VARCHAR, ''),
                   CASE WHEN d.has_adj_close THEN coalesce(b.adjusted_close::VARCHAR, '') END,
                   coalesce(CASE WHEN d.has_missing_volume THEN b.volume::VARCHAR
                                 ELSE trunc(b.volume)::BIGINT::VARCHAR END, ''),
                   b.ticker) AS line
  FROM latest_bars b JOIN downloads d USING (fetch_id)
)
SELECT DISTINCT file_name, 1 AS line_no,
       CASE WHEN has_adj_close THEN 'date,open,high,low,close,adjusted_close,volume,ticker'
            ELSE 'date,open,high,low,close,volume,ticker' END AS line
FROM lines
UNION ALL
SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY date, line) + 1)::INTEGER, line FROM lines
