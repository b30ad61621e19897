-- Per (created day, type, status) of staged transactions: rows, gross amount, distinct customers.
WITH txns AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY extracted_at DESC) AS rn FROM account_transactions) WHERE rn = 1)
SELECT CAST(created_at AS DATE) AS created_date, transaction_type, status, count(*) AS transactions,
       sum(amount) AS total_amount, count(DISTINCT customer_id) AS customers
FROM txns GROUP BY ALL
