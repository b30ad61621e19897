-- Per (customer, month): the balance of the month's last transaction and the month's rows.
WITH txns AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY extracted_at DESC) AS rn FROM account_transactions) WHERE rn = 1), t AS (
  SELECT customer_id, CAST(date_trunc('month', created_at) AS DATE) AS month, balance_after, created_at,
         row_number() OVER (PARTITION BY customer_id, date_trunc('month', created_at) ORDER BY created_at DESC, transaction_id DESC) AS k,
         count(*) OVER (PARTITION BY customer_id, date_trunc('month', created_at)) AS n
  FROM txns WHERE customer_id IS NOT NULL)
SELECT customer_id, month, balance_after AS closing_balance, created_at AS closing_at, n AS transactions FROM t WHERE k = 1
