-- Staged applications without a customer id.
WITH apps AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY extracted_at DESC) AS rn FROM loan_applications) WHERE rn = 1)
SELECT application_id FROM apps WHERE customer_id IS NULL
