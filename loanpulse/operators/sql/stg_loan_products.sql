-- Staged loan products with the width of the amount range.
SELECT product_id, product_name, product_type, min_amount, max_amount, min_term_months,
       max_term_months, base_interest_rate, risk_category, max_amount - min_amount AS amount_range
FROM loan_products
