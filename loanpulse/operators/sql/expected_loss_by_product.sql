WITH a AS (SELECT * FROM loan_applications QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY extracted_at DESC) = 1)
SELECT product_type, count(*), coalesce(sum(requested_amount), 0),
  coalesce(sum(requested_amount) FILTER (default_probability IS NULL), 0),
  coalesce(sum(requested_amount * default_probability), 0)
FROM a LEFT JOIN loan_products p USING (product_id)
LEFT JOIN credit_score_bands ON credit_score BETWEEN score_min AND score_max
WHERE loan_status = 'disbursed'
GROUP BY product_type
