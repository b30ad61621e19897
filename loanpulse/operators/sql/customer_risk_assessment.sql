-- Risk profile plus activity, risk score, default flag and debt category (exact thresholds, as_of 2026-01-01).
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
         sum(CASE WHEN transaction_type = 'payment' THEN amount ELSE 0 END) AS total_payments,
         count(*) FILTER (WHERE status = 'failed') AS total_failed_transactions,
         max(created_at) AS last_transaction_at
  FROM t GROUP BY customer_id
)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS full_name,
       CAST(year(DATE '2026-01-01') - year(c.date_of_birth)
            - CASE WHEN 101 < month(c.date_of_birth) * 100 + day(c.date_of_birth) THEN 1 ELSE 0 END AS INTEGER) AS age,
       c.country, c.city, c.employment_status, c.annual_income,
       CASE WHEN st.n > 0 THEN CAST(st.s AS DOUBLE) / st.n END AS avg_credit_score,
       CASE WHEN st.rn > 0 THEN CAST(st.rs AS DOUBLE) / st.rn END AS avg_debt_to_income_ratio,
       b.band_name AS credit_band, b.risk_level, b.recommended_action, b.default_probability,
       st.total_applications, st.total_defaults, st.total_approved,
       act.total_transactions, act.total_deposits, act.total_withdrawals, act.total_payments,
       act.total_failed_transactions, act.last_transaction_at,
       CAST(CASE b.risk_level WHEN 'very_high' THEN 1 WHEN 'high' THEN 2 WHEN 'medium' THEN 3
                              WHEN 'low' THEN 4 WHEN 'very_low' THEN 5 ELSE 0 END AS INTEGER) AS risk_score,
       coalesce(st.total_defaults > 0, false) AS has_defaults,
       CASE WHEN st.rs > 0.5 * st.rn THEN 'high_debt'
            WHEN st.rs > 0.3 * st.rn THEN 'medium_debt'
            ELSE 'low_debt' END AS debt_category
FROM customers c
LEFT JOIN stats st ON st.customer_id = c.customer_id
LEFT JOIN credit_score_bands b
  ON st.n > 0 AND st.s >= CAST(b.score_min AS BIGINT) * st.n AND st.s <= CAST(b.score_max AS BIGINT) * st.n
LEFT JOIN act ON act.customer_id = c.customer_id
