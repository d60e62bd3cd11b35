-- NaN is tested through its text, which DuckDB never folds away from Parquet statistics.
-- One row per download that cannot be stored, with the first reason that holds.
WITH bars AS (
  SELECT fetch_id,
         coalesce(regexp_matches(bar_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND try_strptime(substr(bar_date, 1, 10), '%Y-%m-%d') IS NOT NULL, false) AS ok_date,
         len(list_filter([open, high, low, close, volume], lambda x: x::VARCHAR <> 'nan')) > 0 AS kept,
         len(list_filter([open, high, low, close, adj_close], lambda x: x::VARCHAR <> 'nan' AND round_even(abs(x) * 10000, 0) >= 1e14)) > 0
           OR coalesce(volume::VARCHAR <> 'nan' AND abs(volume) >= 9223372036854775808, false) AS too_large
  FROM vendor_bars
), per AS (
  SELECT fetch_id, count(*) AS bars, bool_and(ok_date) AS ok_dates, bool_or(kept) AS any_kept, bool_or(kept AND too_large) AS too_large
  FROM bars GROUP BY fetch_id
), judged AS (
  SELECT l.fetch_id, upper(symbol) AS ticker, fetched_at,
         CASE WHEN status IS DISTINCT FROM 'ok' THEN 'failed' WHEN NOT ok_dates THEN 'bad_date' WHEN any_kept IS NOT TRUE THEN 'no_bars'
              WHEN length(symbol) > 10 THEN 'ticker_too_long' WHEN too_large THEN 'too_large' END AS reason,
         coalesce(bars, 0)::BIGINT AS bars
  FROM fetch_log l LEFT JOIN per USING (fetch_id)
)
SELECT * FROM judged WHERE reason IS NOT NULL
