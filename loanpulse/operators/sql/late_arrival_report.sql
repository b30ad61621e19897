-- Per created day over all raw rows: rows extracted more than 48 hours late and the largest delay.
SELECT CAST(created_at AS DATE) AS created_date, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(extracted_at) - epoch_us(created_at) > 172800000000) AS late_rows,
       (count(*) FILTER (WHERE epoch_us(extracted_at) - epoch_us(created_at) > 172800000000))::DOUBLE / count(*) AS late_share,
       max((epoch_us(extracted_at) - epoch_us(created_at)) / 3600000000.0) AS max_delay_hours
FROM account_transactions GROUP BY 1
