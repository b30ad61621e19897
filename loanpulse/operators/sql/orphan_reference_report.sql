-- Null and unmatched customer/product references of the staged applications and transactions.
WITH apps AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY extracted_at DESC) AS rn FROM loan_applications) WHERE rn = 1), txns AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY extracted_at DESC) AS rn FROM account_transactions) WHERE rn = 1), refs AS (
  SELECT 'stg_loan_applications' AS source, 'customer_id' AS column_name, a.customer_id AS id, c.customer_id IS NOT NULL AS hit
  FROM apps a LEFT JOIN (SELECT DISTINCT customer_id FROM customers) c ON a.customer_id = c.customer_id
  UNION ALL
  SELECT 'stg_loan_applications', 'product_id', a.product_id, p.product_id IS NOT NULL
  FROM apps a LEFT JOIN (SELECT DISTINCT product_id FROM loan_products) p ON a.product_id = p.product_id
  UNION ALL
  SELECT 'stg_transactions', 'customer_id', t.customer_id, c.customer_id IS NOT NULL
  FROM txns t LEFT JOIN (SELECT DISTINCT customer_id FROM customers) c ON t.customer_id = c.customer_id)
SELECT source, column_name, 'null' AS kind, count(*) FILTER (WHERE id IS NULL) AS rows, 0::BIGINT AS distinct_ids FROM refs GROUP BY ALL
UNION ALL
SELECT source, column_name, 'missing', count(*) FILTER (WHERE id IS NOT NULL AND NOT hit),
       count(DISTINCT id) FILTER (WHERE id IS NOT NULL AND NOT hit) FROM refs GROUP BY ALL
