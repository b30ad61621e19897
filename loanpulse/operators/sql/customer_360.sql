-- Profile, band, activity and the newest application per customer (undated counts as newest; ties to the greatest id).
WITH apps AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY extracted_at DESC) AS rn
                 FROM loan_applications) WHERE rn = 1
), t AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY extracted_at DESC) AS rn
                 FROM account_transactions) WHERE rn = 1
), stats AS (
  SELECT customer_id,
         sum(CAST(credit_score AS BIGINT)) AS s, count(credit_score) AS n,
         sum(debt_to_income_ratio) AS rs, count(debt_to_income_ratio) AS rn,
         count(*) AS total_applications,
         count(*) FILTER (WHERE loan_status = 'defaulted') AS total_defaults,
         count(*) FILTER (WHERE loan_status = 'approved') AS total_approved
  FROM apps GROUP BY customer_id
), act AS (
  SELECT customer_id, count(*) AS total_transactions,
         sum(CASE WHEN transaction_type = 'deposit' THEN amount ELSE 0 END) AS total_deposits,
         sum(CASE WHEN transaction_type = 'withdrawal' THEN amount ELSE 0 END) AS total_withdrawals,
         count(*) FILTER (WHERE status = 'failed') AS total_failed_transactions,
         CASE WHEN count(amount) > 0 THEN CAST(sum(amount) AS DOUBLE) / count(amount) END AS avg_transaction_amount,
         max(created_at) AS last_transaction_at
  FROM t GROUP BY customer_id
), latest AS (
  SELECT * FROM (
    SELECT a.customer_id, p.product_name, p.product_type, a.loan_status, a.requested_amount, a.applied_at,
           row_number() OVER (PARTITION BY a.customer_id ORDER BY a.applied_at DESC NULLS FIRST, a.application_id DESC) AS k
    FROM apps a LEFT JOIN loan_products p ON a.product_id = p.product_id) WHERE k = 1
)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS full_name,
       CAST(year(DATE '2026-01-01') - year(c.date_of_birth)
            - CASE WHEN 101 < month(c.date_of_birth) * 100 + day(c.date_of_birth) THEN 1 ELSE 0 END AS INTEGER) AS age,
       c.employment_status, c.annual_income, c.city, c.country,
       b.band_name AS credit_band, b.risk_level, b.recommended_action,
       CASE WHEN st.n > 0 THEN CAST(st.s AS DOUBLE) / st.n END AS avg_credit_score,
       CASE WHEN st.rn > 0 THEN CAST(st.rs AS DOUBLE) / st.rn END AS avg_debt_to_income_ratio,
       st.total_applications, st.total_approved, st.total_defaults,
       act.total_transactions, act.total_deposits, act.total_withdrawals, act.total_failed_transactions,
       act.avg_transaction_amount, act.last_transaction_at,
       l.product_name AS latest_product, l.product_type AS latest_product_type,
       l.loan_status AS latest_loan_status, l.requested_amount AS latest_requested_amount,
       l.applied_at AS latest_applied_at
FROM customers c
LEFT JOIN stats st ON st.customer_id = c.customer_id
LEFT JOIN credit_score_bands b
  ON st.n > 0 AND st.s >= CAST(b.score_min AS BIGINT) * st.n AND st.s <= CAST(b.score_max AS BIGINT) * st.n
LEFT JOIN act ON act.customer_id = c.customer_id
LEFT JOIN latest l ON l.customer_id = c.customer_id
