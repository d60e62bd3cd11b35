-- Per upper-cased symbol: downloads by status and the latest fetch time.
SELECT upper(symbol) AS ticker,
       count(*) FILTER (WHERE status = 'ok')::BIGINT AS ok,
       count(*) FILTER (WHERE status = 'empty')::BIGINT AS empty,
       count(*) FILTER (WHERE status = 'error')::BIGINT AS error,
       max(fetched_at) AS last_fetched_at
FROM fetch_log GROUP BY 1
