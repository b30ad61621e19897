-- Per merchant: completed payments and refunds and the refunded share.
WITH txns AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY extracted_at DESC) AS rn FROM account_transactions) WHERE rn = 1), m AS (
  SELECT merchant, coalesce(sum(amount) FILTER (WHERE transaction_type = 'payment'), 0) AS payments,
         coalesce(sum(amount) FILTER (WHERE transaction_type = 'refund'), 0) AS refunds
  FROM txns WHERE merchant IS NOT NULL AND status = 'completed' AND amount IS NOT NULL
    AND transaction_type IN ('payment', 'refund') GROUP BY merchant)
SELECT merchant, payments, refunds, CASE WHEN payments <> 0 THEN CAST(refunds AS DOUBLE) / CAST(payments AS DOUBLE) END AS refund_share FROM m
