-- Per recommended action of the risk assessment: customers, defaulters, applications, defaults and mean score.
WITH apps AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY extracted_at DESC) AS rn FROM loan_applications) WHERE rn = 1), stats AS (
  SELECT customer_id, sum(CAST(credit_score AS BIGINT)) AS s, count(credit_score) AS n, count(*) AS total_applications,
         count(*) FILTER (WHERE loan_status = 'defaulted') AS total_defaults
  FROM apps GROUP BY customer_id)
SELECT b.recommended_action, count(*) AS customers, count(*) FILTER (WHERE st.total_defaults > 0) AS customers_with_defaults,
       sum(st.total_applications) AS applications, sum(st.total_defaults) AS defaults,
       avg(CASE WHEN st.n > 0 THEN CAST(st.s AS DOUBLE) / st.n END) AS mean_credit_score
FROM customers c LEFT JOIN stats st ON st.customer_id = c.customer_id
LEFT JOIN credit_score_bands b ON st.n > 0 AND st.s >= CAST(b.score_min AS BIGINT) * st.n AND st.s <= CAST(b.score_max AS BIGINT) * st.n
GROUP BY b.recommended_action
