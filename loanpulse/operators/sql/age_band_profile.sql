-- Customers, mean income, borrowers and applications per age band at 2026-01-01.
WITH apps AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY extracted_at DESC) AS rn FROM loan_applications) WHERE rn = 1), per AS (SELECT customer_id, count(*) AS k FROM apps WHERE customer_id IS NOT NULL GROUP BY 1),
c AS (
  SELECT c.customer_id, c.annual_income, per.k,
         year(DATE '2026-01-01') - year(date_of_birth) - CASE WHEN 101 < month(date_of_birth) * 100 + day(date_of_birth) THEN 1 ELSE 0 END AS age
  FROM customers c LEFT JOIN per ON per.customer_id = c.customer_id)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 18 THEN 'under_18' WHEN age < 25 THEN '18_24'
            WHEN age < 35 THEN '25_34' WHEN age < 45 THEN '35_44' WHEN age < 55 THEN '45_54'
            WHEN age < 65 THEN '55_64' ELSE '65_plus' END AS age_band,
       count(*) AS customers, CAST(sum(annual_income) AS DOUBLE) / count(annual_income) AS mean_income,
       count(*) FILTER (WHERE k > 0) AS borrowers, coalesce(sum(k), 0) AS applications
FROM c GROUP BY 1
