-- Each staged application with the band holding its credit score.
WITH apps AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY extracted_at DESC) AS rn FROM loan_applications) WHERE rn = 1)
SELECT a.application_id, a.credit_score, b.band_id, b.band_name, b.risk_level
FROM apps a LEFT JOIN credit_score_bands b ON a.credit_score BETWEEN b.score_min AND b.score_max
