-- Weekly and monthly bars of each ticker from its last written daily ones.
WITH staged AS (
  SELECT date, upper(trim(ticker)) AS ticker, open, high, low, close, volume, ingested_at,
         rank() OVER (PARTITION BY upper(trim(ticker)), date ORDER BY ingested_at DESC) AS place
  FROM price_history WHERE date IS NOT NULL AND ticker IS NOT NULL AND close > 0
), bars AS (
  SELECT * FROM staged WHERE place = 1 QUALIFY count(*) OVER (PARTITION BY ticker, date) = 1
)
SELECT ticker, period, date_trunc(period, date)::DATE AS period_start, arg_min(open, date) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, date) AS close, sum(volume)::DECIMAL(38,0) AS volume, count(*) AS bars
FROM bars CROSS JOIN (VALUES ('week'), ('month')) p(period)
GROUP BY ALL
