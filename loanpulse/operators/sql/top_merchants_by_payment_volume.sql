-- The twenty merchants with the largest completed payment totals, ties by name.
WITH txns AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY extracted_at DESC) AS rn FROM account_transactions) WHERE rn = 1), m AS (
  SELECT merchant, sum(amount) AS total_amount, count(*) AS payments FROM txns
  WHERE transaction_type = 'payment' AND status = 'completed' AND merchant IS NOT NULL AND amount IS NOT NULL
  GROUP BY merchant)
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, merchant ASC) AS INTEGER) AS rank, merchant, total_amount, payments
FROM m ORDER BY rank LIMIT 20
