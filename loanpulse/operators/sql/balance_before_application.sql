-- Per dated application of a known customer id: the latest staged transaction at or before it.
WITH apps AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY extracted_at DESC) AS rn FROM loan_applications) WHERE rn = 1), txns AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY extracted_at DESC) AS rn FROM account_transactions) WHERE rn = 1)
SELECT a.application_id, a.customer_id, a.applied_at, t.transaction_id AS last_transaction_id,
       t.balance_after AS last_balance, t.created_at AS last_transaction_at
FROM apps a LEFT JOIN LATERAL (
  SELECT transaction_id, balance_after, created_at FROM txns
  WHERE txns.customer_id = a.customer_id AND txns.created_at <= a.applied_at
  ORDER BY created_at DESC, transaction_id DESC LIMIT 1) t ON true
WHERE a.customer_id IS NOT NULL AND a.applied_at IS NOT NULL
