-- Per (application month, product type): counts by exact status and the remaining 'other'.
WITH apps AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY extracted_at DESC) AS rn FROM loan_applications) WHERE rn = 1), a AS (SELECT a.*, p.product_type FROM apps a LEFT JOIN loan_products p ON a.product_id = p.product_id)
SELECT CAST(date_trunc('month', applied_at) AS DATE) AS month, product_type, count(*) AS applications,
       count(*) FILTER (WHERE loan_status = 'pending') AS pending,
       count(*) FILTER (WHERE loan_status = 'approved') AS approved,
       count(*) FILTER (WHERE loan_status = 'rejected') AS rejected,
       count(*) FILTER (WHERE loan_status = 'disbursed') AS disbursed,
       count(*) FILTER (WHERE loan_status = 'defaulted') AS defaulted,
       count(*) FILTER (WHERE loan_status = 'closed') AS closed,
       count(*) FILTER (WHERE loan_status IS NULL OR loan_status NOT IN ('pending','approved','rejected','disbursed','defaulted','closed')) AS other
FROM a GROUP BY ALL
