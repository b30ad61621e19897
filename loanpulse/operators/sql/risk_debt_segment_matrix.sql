-- Customers, defaulters, mean income and applications per (risk level, debt category) of the assessment.
WITH apps AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY extracted_at DESC) AS rn FROM loan_applications) WHERE rn = 1), stats AS (SELECT customer_id, sum(CAST(credit_score AS BIGINT)) AS s, count(credit_score) AS n, sum(debt_to_income_ratio) AS rs, count(debt_to_income_ratio) AS rn, count(*) AS total_applications, count(*) FILTER (WHERE loan_status = 'defaulted') AS total_defaults FROM apps GROUP BY customer_id), prof AS (SELECT c.customer_id, c.annual_income, st.n, st.s, st.rs, st.rn, st.total_applications, st.total_defaults, b.band_name AS credit_band, b.risk_level FROM customers c LEFT JOIN stats st ON st.customer_id = c.customer_id LEFT JOIN credit_score_bands b ON st.n > 0 AND st.s >= CAST(b.score_min AS BIGINT) * st.n AND st.s <= CAST(b.score_max AS BIGINT) * st.n)
SELECT risk_level,
       CASE WHEN rs > 0.5 * rn THEN 'high_debt' WHEN rs > 0.3 * rn THEN 'medium_debt' ELSE 'low_debt' END AS debt_category,
       count(*) AS customers, count(*) FILTER (WHERE total_defaults > 0) AS with_defaults,
       CAST(sum(annual_income) AS DOUBLE) / count(annual_income) AS mean_income,
       sum(total_applications) AS applications
FROM prof GROUP BY ALL
