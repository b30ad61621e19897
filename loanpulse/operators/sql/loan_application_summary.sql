-- Per staged application: product terms, amount eligibility and simple annual interest.
WITH apps AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY extracted_at DESC) AS rn
                 FROM loan_applications) WHERE rn = 1
)
SELECT a.application_id, a.customer_id, a.loan_status, a.requested_amount, a.credit_score,
       a.debt_to_income_ratio, a.employment_status, a.applied_at, a.reviewed_at,
       p.product_name, p.product_type, p.base_interest_rate, p.risk_category, p.min_amount, p.max_amount,
       CASE WHEN a.requested_amount < p.min_amount THEN 'below_minimum'
            WHEN a.requested_amount > p.max_amount THEN 'above_maximum'
            ELSE 'within_range' END AS amount_eligibility,
       CAST(round(a.requested_amount * p.base_interest_rate * 0.01, 2) AS DECIMAL(18,2)) AS estimated_annual_interest
FROM apps a LEFT JOIN loan_products p ON a.product_id = p.product_id
