-- Staged customers at as_of 2026-01-01: full name, age in completed years, lower-cased email.
SELECT customer_id, first_name, last_name,
       first_name || ' ' || last_name AS full_name,
       lower(email) AS email, phone, date_of_birth,
       CAST(year(DATE '2026-01-01') - year(date_of_birth)
            - CASE WHEN 101 < month(date_of_birth) * 100 + day(date_of_birth) THEN 1 ELSE 0 END AS INTEGER) AS age,
       country, city, employment_status, annual_income, CAST(created_at AS TIMESTAMP) AS created_at
FROM customers
