-- NaN is tested through its text, which DuckDB never folds away from Parquet statistics.
-- Empty bars dropped and rows kept per ticker, over 'ok' downloads whose dates all parse.
WITH rows AS (
  SELECT *,
         coalesce(regexp_matches(bar_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND try_strptime(substr(bar_date, 1, 10), '%Y-%m-%d') IS NOT NULL, false) AS ok_date,
         (open IS NULL OR open::VARCHAR = 'nan') AND (high IS NULL OR high::VARCHAR = 'nan') AND (low IS NULL OR low::VARCHAR = 'nan')
           AND (close IS NULL OR close::VARCHAR = 'nan') AND (volume IS NULL OR volume::VARCHAR = 'nan') AS empty_bar
  FROM vendor_bars
), parsed AS (
  SELECT fetch_id FROM rows JOIN fetch_log USING (fetch_id) WHERE status = 'ok' GROUP BY fetch_id
  HAVING count(*) FILTER (WHERE NOT ok_date) = 0
)
SELECT upper(symbol) AS ticker, count(*) FILTER (WHERE empty_bar)::BIGINT AS rows_dropped,
       count(*) FILTER (WHERE NOT empty_bar)::BIGINT AS rows_kept
FROM rows WHERE fetch_id IN (SELECT fetch_id FROM parsed)
GROUP BY 1
