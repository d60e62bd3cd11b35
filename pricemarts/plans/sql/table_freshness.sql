-- Latest stored date and row count.
SELECT max(date) AS latest_date, count(*)::BIGINT AS row_count FROM price_history
