-- Per (customer, month): gross amount per transaction type and for all other labels.
WITH txns AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY extracted_at DESC) AS rn FROM account_transactions) WHERE rn = 1)
SELECT customer_id, CAST(date_trunc('month', created_at) AS DATE) AS month,
       sum(amount) FILTER (WHERE transaction_type = 'deposit') AS deposit,
       sum(amount) FILTER (WHERE transaction_type = 'withdrawal') AS withdrawal,
       sum(amount) FILTER (WHERE transaction_type = 'transfer') AS transfer,
       sum(amount) FILTER (WHERE transaction_type = 'payment') AS payment,
       sum(amount) FILTER (WHERE transaction_type = 'refund') AS refund,
       sum(amount) FILTER (WHERE transaction_type IS NULL OR transaction_type NOT IN ('deposit','withdrawal','transfer','payment','refund')) AS other
FROM txns GROUP BY ALL
