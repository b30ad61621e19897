-- Per (application month, product type) of booked loans: bookings, defaults, rate and amount.
WITH apps AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY extracted_at DESC) AS rn FROM loan_applications) WHERE rn = 1)
SELECT CAST(date_trunc('month', a.applied_at) AS DATE) AS vintage, p.product_type, count(*) AS booked,
       count(*) FILTER (WHERE a.loan_status = 'defaulted') AS defaulted,
       (count(*) FILTER (WHERE a.loan_status = 'defaulted'))::DOUBLE / count(*) AS default_rate,
       sum(a.requested_amount) AS booked_amount
FROM apps a LEFT JOIN loan_products p ON a.product_id = p.product_id
WHERE a.loan_status IN ('disbursed', 'defaulted', 'closed') AND a.applied_at IS NOT NULL GROUP BY ALL
