-- Per customer: application history, exact means, outcome counts and the band holding the exact mean score.
WITH apps AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY extracted_at DESC) AS rn
                 FROM loan_applications) WHERE rn = 1
), stats AS (
  SELECT customer_id,
         sum(CAST(credit_score AS BIGINT)) AS s, count(credit_score) AS n,
         sum(debt_to_income_ratio) AS rs, count(debt_to_income_ratio) AS rn,
         count(*) AS total_applications,
         count(*) FILTER (WHERE loan_status = 'defaulted') AS total_defaults,
         count(*) FILTER (WHERE loan_status = 'approved') AS total_approved
  FROM apps GROUP BY customer_id
)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS full_name,
       CAST(year(DATE '2026-01-01') - year(c.date_of_birth)
            - CASE WHEN 101 < month(c.date_of_birth) * 100 + day(c.date_of_birth) THEN 1 ELSE 0 END AS INTEGER) AS age,
       c.country, c.city, c.employment_status, c.annual_income,
       CASE WHEN st.n > 0 THEN CAST(st.s AS DOUBLE) / st.n END AS avg_credit_score,
       CASE WHEN st.rn > 0 THEN CAST(st.rs AS DOUBLE) / st.rn END AS avg_debt_to_income_ratio,
       st.total_applications, st.total_defaults, st.total_approved,
       b.band_name AS credit_band, b.risk_level, b.recommended_action, b.default_probability
FROM customers c
LEFT JOIN stats st ON st.customer_id = c.customer_id
LEFT JOIN credit_score_bands b
  ON st.n > 0 AND st.s >= CAST(b.score_min AS BIGINT) * st.n AND st.s <= CAST(b.score_max AS BIGINT) * st.n
