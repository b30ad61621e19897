-- Per (product type, amount eligibility) of the application summary: applications and requested amount.
WITH apps AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY extracted_at DESC) AS rn FROM loan_applications) WHERE rn = 1)
SELECT p.product_type,
       CASE WHEN a.requested_amount < p.min_amount THEN 'below_minimum'
            WHEN a.requested_amount > p.max_amount THEN 'above_maximum' ELSE 'within_range' END AS amount_eligibility,
       count(*) AS applications, sum(a.requested_amount) AS requested_amount
FROM apps a LEFT JOIN loan_products p ON a.product_id = p.product_id GROUP BY ALL
