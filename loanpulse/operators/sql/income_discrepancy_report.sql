-- Applications whose stated income is over 1.5 times, or under 1/1.5 of, the customer record.
WITH apps AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY extracted_at DESC) AS rn FROM loan_applications) WHERE rn = 1)
SELECT a.application_id, a.customer_id, a.annual_income AS stated_income, c.annual_income AS recorded_income,
       CAST(a.annual_income AS DOUBLE) / CAST(c.annual_income AS DOUBLE) AS ratio
FROM apps a JOIN customers c ON a.customer_id = c.customer_id
WHERE a.annual_income IS NOT NULL AND c.annual_income > 0
  AND (a.annual_income > 1.5 * c.annual_income OR a.annual_income * 1.5 < c.annual_income)
