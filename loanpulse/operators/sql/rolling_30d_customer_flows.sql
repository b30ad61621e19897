-- Per customer and active day: deposits, withdrawals and rows over the trailing 30 days.
WITH txns AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY extracted_at DESC) AS rn FROM account_transactions) WHERE rn = 1), d AS (
  SELECT customer_id, CAST(created_at AS DATE) AS day,
         sum(amount) FILTER (WHERE transaction_type = 'deposit') AS dep,
         sum(amount) FILTER (WHERE transaction_type = 'withdrawal') AS wd, count(*) AS n
  FROM txns WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT customer_id, day,
       coalesce(sum(dep) OVER w, 0) AS deposits_30d, coalesce(sum(wd) OVER w, 0) AS withdrawals_30d,
       sum(n) OVER w AS transactions_30d
FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY (day - DATE '1970-01-01') RANGE BETWEEN 29 PRECEDING AND CURRENT ROW)
