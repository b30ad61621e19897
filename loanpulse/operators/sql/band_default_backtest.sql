-- Per score band of the applications' own scores: outcomes, defaults, observed rate and stated probability.
WITH apps AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY extracted_at DESC) AS rn FROM loan_applications) WHERE rn = 1)
SELECT b.band_id,
       count(*) FILTER (WHERE a.loan_status IN ('approved','disbursed','defaulted','closed')) AS outcomes,
       count(*) FILTER (WHERE a.loan_status = 'defaulted') AS defaulted,
       CASE WHEN count(*) FILTER (WHERE a.loan_status IN ('approved','disbursed','defaulted','closed')) > 0
            THEN (count(*) FILTER (WHERE a.loan_status = 'defaulted'))::DOUBLE
                 / count(*) FILTER (WHERE a.loan_status IN ('approved','disbursed','defaulted','closed')) END AS observed_rate,
       any_value(b.default_probability) AS default_probability
FROM apps a JOIN credit_score_bands b ON a.credit_score BETWEEN b.score_min AND b.score_max
GROUP BY b.band_id
