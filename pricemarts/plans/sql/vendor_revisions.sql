-- NaN is tested through its text, which DuckDB never folds away from Parquet statistics.
-- Per (ticker, date) over usable downloads' rows with a close: downloads, distinct rounded
-- closes, least and greatest close, and the close of the latest download.
WITH rows AS (
  SELECT *,
         coalesce(regexp_matches(bar_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND try_strptime(substr(bar_date, 1, 10), '%Y-%m-%d') IS NOT NULL, false) AS ok_date,
         (open IS NULL OR open::VARCHAR = 'nan') AND (high IS NULL OR high::VARCHAR = 'nan') AND (low IS NULL OR low::VARCHAR = 'nan')
           AND (close IS NULL OR close::VARCHAR = 'nan') AND (volume IS NULL OR volume::VARCHAR = 'nan') AS empty_bar
  FROM vendor_bars
), usable AS (
  SELECT fetch_id FROM rows JOIN fetch_log USING (fetch_id) WHERE status = 'ok' GROUP BY fetch_id
  HAVING count(*) FILTER (WHERE NOT ok_date) = 0 AND count(*) FILTER (WHERE NOT empty_bar) > 0
), bars AS (
  SELECT r.fetch_id, upper(r.symbol) AS ticker, try_strptime(substr(bar_date, 1, 10), '%Y-%m-%d')::DATE AS date,
         round_even(r.close * 10000, 0) / 10000 AS close, f.fetched_at
  FROM rows r JOIN fetch_log f USING (fetch_id)
  WHERE r.fetch_id IN (SELECT fetch_id FROM usable) AND NOT empty_bar AND r.close IS NOT NULL AND r.close::VARCHAR <> 'nan'
)
SELECT ticker, date, count(DISTINCT fetch_id)::BIGINT AS downloads, count(DISTINCT close)::BIGINT AS versions,
       min(close) AS min_close, max(close) AS max_close,
       arg_max(close, (fetched_at, fetch_id)) AS latest_close
FROM bars GROUP BY ticker, date
