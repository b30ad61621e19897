-- Per dated application: the customer's applications in the 30 days up to it, and distinct products among them.
WITH apps AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY extracted_at DESC) AS rn FROM loan_applications) WHERE rn = 1), a AS (SELECT * FROM apps WHERE customer_id IS NOT NULL AND applied_at IS NOT NULL)
SELECT x.application_id, x.customer_id, count(*) AS apps_30d, count(DISTINCT y.product_id) AS distinct_products_30d
FROM a x JOIN a y ON x.customer_id = y.customer_id
 AND y.applied_at <= x.applied_at AND y.applied_at > x.applied_at - INTERVAL 30 DAY
GROUP BY x.application_id, x.customer_id
