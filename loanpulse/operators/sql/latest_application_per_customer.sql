-- Per customer id (null included): the newest staged application, undated counting as newest, ties to the greatest id.
WITH apps AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY extracted_at DESC) AS rn
                 FROM loan_applications) WHERE rn = 1
)
SELECT customer_id, application_id, product_name, product_type, latest_loan_status,
       latest_requested_amount, latest_applied_at
FROM (
  SELECT a.customer_id, a.application_id, p.product_name, p.product_type, a.loan_status AS latest_loan_status,
         a.requested_amount AS latest_requested_amount, a.applied_at AS latest_applied_at,
         row_number() OVER (PARTITION BY a.customer_id ORDER BY a.applied_at DESC NULLS FIRST, a.application_id DESC) AS k
  FROM apps a LEFT JOIN loan_products p ON a.product_id = p.product_id)
WHERE k = 1
