WITH days AS (
  SELECT customer_email AS email, sale_date, customer_first_name AS first_name, customer_last_name AS last_name,
         customer_age AS age, customer_country AS country, customer_postal_code AS postal_code
  FROM (SELECT * FROM raw_data UNION ALL SELECT * FROM raw_data_delta)
  WHERE customer_email IS NOT NULL AND sale_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY email, sale_date ORDER BY
    first_name NULLS LAST, last_name NULLS LAST, age NULLS LAST, country NULLS LAST, postal_code NULLS LAST) = 1),
starts AS (
  SELECT * FROM days
  WINDOW by_day AS (PARTITION BY email ORDER BY sale_date)
  QUALIFY row_number() OVER by_day = 1
    OR first_name IS DISTINCT FROM lag(first_name) OVER by_day
    OR last_name IS DISTINCT FROM lag(last_name) OVER by_day
    OR age IS DISTINCT FROM lag(age) OVER by_day
    OR country IS DISTINCT FROM lag(country) OVER by_day
    OR postal_code IS DISTINCT FROM lag(postal_code) OVER by_day)
SELECT email, sale_date AS valid_from,
       CAST(lead(sale_date) OVER (PARTITION BY email ORDER BY sale_date) - 1 AS date) AS valid_to,
       first_name, last_name, age, country, postal_code
FROM starts
