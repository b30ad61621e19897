-- Per product type: reviewed, unreviewed and negative rows; mean and max non-negative review hours.
WITH apps AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY extracted_at DESC) AS rn FROM loan_applications) WHERE rn = 1), a AS (
  SELECT p.product_type, a.applied_at, a.reviewed_at,
         (epoch_us(a.reviewed_at) - epoch_us(a.applied_at)) / 3600000000.0 AS hours
  FROM apps a LEFT JOIN loan_products p ON a.product_id = p.product_id)
SELECT product_type,
       count(*) FILTER (WHERE applied_at IS NOT NULL AND reviewed_at IS NOT NULL) AS reviewed,
       count(*) FILTER (WHERE reviewed_at IS NULL) AS unreviewed,
       count(*) FILTER (WHERE hours < 0) AS negative_rows,
       avg(hours) FILTER (WHERE hours >= 0) AS mean_hours,
       max(hours) FILTER (WHERE hours >= 0) AS max_hours
FROM a GROUP BY product_type
