WITH a AS (SELECT * FROM loan_applications QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY extracted_at DESC) = 1),
s AS (
  SELECT customer_id,
    coalesce(sum(requested_amount) FILTER (loan_status = 'approved'), 0) AS approved,
    coalesce(sum(requested_amount) FILTER (loan_status = 'disbursed'), 0) AS disbursed
  FROM a GROUP BY customer_id
)
SELECT c.customer_id, c.annual_income, coalesce(approved, 0), coalesce(disbursed, 0), c.annual_income * 0.5,
  coalesce(approved, 0) + coalesce(disbursed, 0) > c.annual_income * 0.5
FROM customers c LEFT JOIN s USING (customer_id)
