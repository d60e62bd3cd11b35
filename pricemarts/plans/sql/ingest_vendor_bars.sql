-- NaN is tested through its text, which DuckDB never folds away from Parquet statistics.
-- Standardised rows of usable downloads: status 'ok', every bar_date a real YYYY-MM-DD
-- prefix, at least one row with a price or volume. Values rounded half to even to 4 places.
WITH rows AS (
  SELECT *,
         coalesce(regexp_matches(bar_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND try_strptime(substr(bar_date, 1, 10), '%Y-%m-%d') IS NOT NULL, false) AS ok_date,
         (open IS NULL OR open::VARCHAR = 'nan') AND (high IS NULL OR high::VARCHAR = 'nan') AND (low IS NULL OR low::VARCHAR = 'nan')
           AND (close IS NULL OR close::VARCHAR = 'nan') AND (volume IS NULL OR volume::VARCHAR = 'nan') AS empty_bar
  FROM vendor_bars
), usable AS (
  SELECT fetch_id FROM rows JOIN fetch_log USING (fetch_id)
  WHERE status = 'ok'
  GROUP BY fetch_id
  HAVING count(*) FILTER (WHERE NOT ok_date) = 0 AND count(*) FILTER (WHERE NOT empty_bar) > 0
)
SELECT fetch_id, upper(symbol) AS ticker, try_strptime(substr(bar_date, 1, 10), '%Y-%m-%d')::DATE AS date,
       CASE WHEN open::VARCHAR <> 'nan' THEN round_even(open * 10000, 0) / 10000 END AS open,
       CASE WHEN high::VARCHAR <> 'nan' THEN round_even(high * 10000, 0) / 10000 END AS high,
       CASE WHEN low::VARCHAR <> 'nan' THEN round_even(low * 10000, 0) / 10000 END AS low,
       CASE WHEN close::VARCHAR <> 'nan' THEN round_even(close * 10000, 0) / 10000 END AS close,
       CASE WHEN adj_close::VARCHAR <> 'nan' THEN round_even(adj_close * 10000, 0) / 10000 END AS adjusted_close,
       CASE WHEN volume::VARCHAR <> 'nan' THEN round_even(volume * 10000, 0) / 10000 END AS volume
FROM rows WHERE fetch_id IN (SELECT fetch_id FROM usable) AND NOT empty_bar
