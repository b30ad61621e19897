-- Label values outside their accepted lists, with the entry they match once trimmed and lower-cased.
WITH v AS (
  SELECT 'customers' AS table_name, 'employment_status' AS column_name, employment_status AS value,
         ['employed','self_employed','unemployed','retired'] AS ok FROM customers
  UNION ALL SELECT 'loan_applications', 'employment_status', employment_status, ['employed','self_employed','unemployed','retired'] FROM loan_applications
  UNION ALL SELECT 'loan_applications', 'loan_status', loan_status, ['pending','approved','rejected','disbursed','defaulted','closed'] FROM loan_applications
  UNION ALL SELECT 'account_transactions', 'transaction_type', transaction_type, ['deposit','withdrawal','transfer','payment','refund'] FROM account_transactions
  UNION ALL SELECT 'account_transactions', 'status', status, ['completed','pending','failed'] FROM account_transactions)
SELECT table_name, column_name, value, count(*) AS rows,
       CASE WHEN list_contains(any_value(ok), lower(regexp_replace(value, '^\s+|\s+$', '', 'g'))) THEN lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) END AS fixes_to
FROM v WHERE value IS NOT NULL AND NOT list_contains(ok, value) GROUP BY table_name, column_name, value
