-- Normalised emails (trimmed, lower-cased) shared by two or more customers, with ids ascending.
SELECT lower(trim(email, E' \t\n\r')) AS email, count(*) AS customers, list_sort(list(customer_id)) AS customer_ids
FROM customers WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
