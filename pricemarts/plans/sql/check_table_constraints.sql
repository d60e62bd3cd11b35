-- CSV data lines the price table would refuse, read under each file's own header, with the
-- first reason that holds: bad_date, ticker_too_long, price_overflow, fractional_volume.
WITH heads AS (
  SELECT file_name,
         list_transform(string_split(regexp_replace(line, '\r$', ''), ','),
                        lambda x: replace(replace(lower(trim(x)), ' ', '_'), '-', '_')) AS names
  FROM csv_lines WHERE line_no = 1
), pos AS (
  SELECT file_name,
         coalesce(list_position(names, 'date'), 0) AS p_date,
         coalesce(list_position(names, 'ticker'), 0) AS p_ticker,
         coalesce(list_position(names, 'open'), 0) AS p_open,
         coalesce(list_position(names, 'high'), 0) AS p_high,
         coalesce(list_position(names, 'low'), 0) AS p_low,
         coalesce(list_position(names, 'close'), 0) AS p_close,
         coalesce(list_position(names, 'adjusted_close'), list_position(names, 'adj_close'),
                  list_position(names, 'adjclose'), 0) AS p_adj,
         coalesce(list_position(names, 'volume'), 0) AS p_volume
  FROM heads
), data AS (
  SELECT l.file_name, l.line_no, string_split(regexp_replace(l.line, '\r$', ''), ',') AS f, p.*
  FROM csv_lines l JOIN pos p USING (file_name) WHERE l.line_no > 1
), cells AS (
  SELECT file_name, line_no, p_adj > 0 AS has_adj,
         nullif(CASE WHEN p_date > 0 THEN f[p_date] END, '') AS t_date,
         nullif(CASE WHEN p_ticker > 0 THEN f[p_ticker] END, '') AS t_ticker,
         nullif(CASE WHEN p_open > 0 THEN f[p_open] END, '') AS t_open,
         nullif(CASE WHEN p_high > 0 THEN f[p_high] END, '') AS t_high,
         nullif(CASE WHEN p_low > 0 THEN f[p_low] END, '') AS t_low,
         nullif(CASE WHEN p_close > 0 THEN f[p_close] END, '') AS t_close,
         nullif(CASE WHEN p_adj > 0 THEN f[p_adj] END, '') AS t_adj,
         nullif(CASE WHEN p_volume > 0 THEN f[p_volume] END, '') AS t_volume
  FROM data
), parsed AS (
  SELECT *,
         CASE WHEN regexp_matches(t_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(substr(t_date, 1, 10), '%Y-%m-%d')::DATE
              WHEN regexp_full_match(t_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN try_strptime(t_date, '%m/%d/%Y')::DATE END AS d,
         CASE WHEN regexp_full_match(t_open, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(trim(t_open) AS DOUBLE) END AS n_open,
         CASE WHEN regexp_full_match(t_high, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(trim(t_high) AS DOUBLE) END AS n_high,
         CASE WHEN regexp_full_match(t_low, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(trim(t_low) AS DOUBLE) END AS n_low,
         CASE WHEN regexp_full_match(t_close, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(trim(t_close) AS DOUBLE) END AS n_close,
         CASE WHEN regexp_full_match(t_adj, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(trim(t_adj) AS DOUBLE) END AS n_adj,
         CASE WHEN regexp_full_match(t_volume, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(trim(t_volume) AS DOUBLE) END AS n_volume
  FROM cells
), judged AS (
  SELECT *,
         CASE WHEN t_date IS NOT NULL AND d IS NULL THEN 'bad_date'
              WHEN length(t_ticker) > 10 THEN 'ticker_too_long'
              WHEN abs(n_open) >= 1e10 OR abs(n_high) >= 1e10 OR abs(n_low) >= 1e10
                   OR abs(n_close) >= 1e10 OR abs(n_adj) >= 1e10 THEN 'price_overflow'
              WHEN n_volume <> floor(n_volume) THEN 'fractional_volume' END AS reason
  FROM parsed
)
SELECT file_name, line_no, reason FROM judged WHERE reason IS NOT NULL
