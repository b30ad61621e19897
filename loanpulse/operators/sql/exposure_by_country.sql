-- Disbursed loans of known customers by the customer's country and city.
WITH apps AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY extracted_at DESC) AS rn FROM loan_applications) WHERE rn = 1)
SELECT c.country, c.city, count(*) AS loans, count(DISTINCT a.customer_id) AS borrowers,
       sum(a.requested_amount) AS disbursed_amount
FROM apps a JOIN customers c ON a.customer_id = c.customer_id
WHERE a.loan_status = 'disbursed' GROUP BY ALL
