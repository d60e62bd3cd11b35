-- NaN is tested through its text, which DuckDB never folds away from Parquet statistics.
-- Per requested ticker (logged symbols upper-cased, plus the watchlist): downloads, usable
-- downloads, failures, last usable fetch time, status and watchlist membership.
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
), per AS (
  SELECT upper(symbol) AS ticker, count(*) AS fetches,
         count(*) FILTER (WHERE fetch_id IN (SELECT fetch_id FROM usable)) AS usable_fetches,
         max(fetched_at) FILTER (WHERE fetch_id IN (SELECT fetch_id FROM usable)) AS last_usable_at
  FROM fetch_log GROUP BY 1
), everyone AS (
  SELECT ticker FROM per UNION SELECT ticker FROM watchlist
)
SELECT e.ticker, coalesce(p.fetches, 0)::BIGINT AS fetches, coalesce(p.usable_fetches, 0)::BIGINT AS usable_fetches,
       (coalesce(p.fetches, 0) - coalesce(p.usable_fetches, 0))::BIGINT AS failed_fetches,
       p.last_usable_at,
       CASE WHEN coalesce(p.fetches, 0) = 0 THEN 'never_fetched'
            WHEN coalesce(p.usable_fetches, 0) = 0 THEN 'failed' ELSE 'ok' END AS status,
       e.ticker IN (SELECT ticker FROM watchlist) AS in_watchlist
FROM everyone e LEFT JOIN per p USING (ticker)
