-- Per product type and risk category: volume, outcome counts, rounded exact means and totals.
WITH apps AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY extracted_at DESC) AS rn
                 FROM loan_applications) WHERE rn = 1
), s AS (
  SELECT p.product_type, p.risk_category, a.requested_amount, a.credit_score, a.debt_to_income_ratio,
         p.base_interest_rate, a.loan_status,
         CAST(round(a.requested_amount * p.base_interest_rate * 0.01, 2) AS DECIMAL(18,2)) AS interest
  FROM apps a LEFT JOIN loan_products p ON a.product_id = p.product_id
)
SELECT product_type, risk_category, count(*) AS total_applications,
       count(*) FILTER (WHERE loan_status = 'approved') AS total_approved,
       count(*) FILTER (WHERE loan_status = 'rejected') AS total_rejected,
       count(*) FILTER (WHERE loan_status = 'defaulted') AS total_defaulted,
       count(*) FILTER (WHERE loan_status = 'disbursed') AS total_disbursed,
       CAST(((2 * CAST(sum(requested_amount) * 100 AS HUGEINT) + count(requested_amount)) // (2 * count(requested_amount))) AS DOUBLE) / 100 AS avg_requested_amount,
       sum(requested_amount) AS total_requested_amount,
       CAST(((2 * CAST(sum(credit_score) * 100 AS HUGEINT) + count(credit_score)) // (2 * count(credit_score))) AS DOUBLE) / 100 AS avg_credit_score,
       CAST(((2 * CAST(sum(debt_to_income_ratio) * 10000 AS HUGEINT) + count(debt_to_income_ratio)) // (2 * count(debt_to_income_ratio))) AS DOUBLE) / 10000 AS avg_debt_to_income_ratio,
       CAST(((2 * CAST(sum(base_interest_rate) * 100 AS HUGEINT) + count(base_interest_rate)) // (2 * count(base_interest_rate))) AS DOUBLE) / 100 AS avg_interest_rate,
       sum(interest) AS total_estimated_interest
FROM s GROUP BY product_type, risk_category
