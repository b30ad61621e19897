-- Volume per (type, category), per type and in total.
WITH apps AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY extracted_at DESC) AS rn FROM loan_applications) WHERE rn = 1), s AS (
  SELECT p.product_type, p.risk_category, a.requested_amount,
         CAST(round(a.requested_amount * p.base_interest_rate * 0.01, 2) AS DECIMAL(18,2)) AS interest
  FROM apps a LEFT JOIN loan_products p ON a.product_id = p.product_id)
SELECT CASE grouping(product_type, risk_category) WHEN 0 THEN 'detail' WHEN 1 THEN 'product_type' ELSE 'total' END AS level,
       product_type, risk_category, count(*) AS applications, sum(requested_amount) AS requested_amount,
       sum(interest) AS estimated_interest
FROM s GROUP BY ROLLUP (product_type, risk_category)
