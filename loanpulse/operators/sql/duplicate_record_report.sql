-- Rows, distinct rows, distinct ids and multi-version ids of each raw table.
SELECT 'loan_applications' AS table_name, (SELECT count(*) FROM loan_applications) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_applications)) AS distinct_rows,
       count(*) AS distinct_ids, count(*) FILTER (WHERE v > 1) AS multi_version_ids, max(v) AS max_versions
FROM (SELECT application_id, count(DISTINCT extracted_at) AS v FROM loan_applications GROUP BY 1)
UNION ALL
SELECT 'account_transactions', (SELECT count(*) FROM account_transactions),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM account_transactions)),
       count(*), count(*) FILTER (WHERE v > 1), max(v)
FROM (SELECT transaction_id, count(DISTINCT extracted_at) AS v FROM account_transactions GROUP BY 1)
