WITH t AS (
  SELECT customer_email, customer_first_name, customer_last_name, customer_age, customer_country,
         customer_postal_code, count(*) AS n
  FROM raw_data WHERE customer_email IS NOT NULL GROUP BY ALL
)
SELECT customer_email, count(*) AS variants, sum(n)::BIGINT AS sales FROM t GROUP BY 1 HAVING count(*) > 1
