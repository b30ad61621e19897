-- Per customer id seen in staged transactions: counts, gross sums by type, failures, activity span.
WITH t AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY extracted_at DESC) AS rn
                 FROM account_transactions) WHERE rn = 1
)
SELECT customer_id, count(*) AS total_transactions, sum(amount) AS total_amount,
       CASE WHEN count(amount) > 0 THEN CAST(sum(amount) AS DOUBLE) / count(amount) END AS avg_transaction_amount,
       max(amount) AS max_transaction_amount,
       sum(CASE WHEN transaction_type = 'deposit' THEN amount ELSE 0 END) AS total_deposits,
       sum(CASE WHEN transaction_type = 'withdrawal' THEN amount ELSE 0 END) AS total_withdrawals,
       sum(CASE WHEN transaction_type = 'payment' THEN amount ELSE 0 END) AS total_payments,
       count(*) FILTER (WHERE status = 'failed') AS total_failed_transactions,
       max(created_at) AS last_transaction_at, min(created_at) AS first_transaction_at
FROM t GROUP BY customer_id
