-- Latest extracted version of each transaction.
SELECT transaction_id, customer_id, transaction_type, amount, balance_after, currency, status,
       merchant, description, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY extracted_at DESC) AS rn
      FROM account_transactions)
WHERE rn = 1
