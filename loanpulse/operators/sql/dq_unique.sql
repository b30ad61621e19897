-- Lower-cased customer emails that occur more than once.
SELECT lower(email) AS value, count(*) AS n FROM customers WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1
