-- Staged transaction types outside the accepted list, with their row counts.
WITH txns AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY extracted_at DESC) AS rn FROM account_transactions) WHERE rn = 1)
SELECT transaction_type AS value, count(*) AS n FROM txns
WHERE transaction_type IS NOT NULL AND transaction_type NOT IN ('deposit','withdrawal','transfer','payment','refund')
GROUP BY 1
