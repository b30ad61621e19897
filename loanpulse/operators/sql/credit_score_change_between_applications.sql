-- Per dated application of a known customer id: the previous application, score change and days since.
WITH apps AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY extracted_at DESC) AS rn FROM loan_applications) WHERE rn = 1), a AS (SELECT * FROM apps WHERE customer_id IS NOT NULL AND applied_at IS NOT NULL)
SELECT application_id, customer_id,
       lag(application_id) OVER w AS prev_application_id,
       credit_score - lag(credit_score) OVER w AS score_change,
       (epoch_us(applied_at) - epoch_us(lag(applied_at) OVER w)) / 86400000000.0 AS days_since_previous
FROM a WINDOW w AS (PARTITION BY customer_id ORDER BY applied_at, application_id)
