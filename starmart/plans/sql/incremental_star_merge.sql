-- uses: star
SELECT customer_id, first_name, last_name, age, email, country, postal_code, false AS added
FROM dim_customer
UNION ALL
SELECT coalesce((SELECT max(customer_id) FROM dim_customer), 0)
         + row_number() OVER (ORDER BY email ASC NULLS LAST) AS customer_id,
       first_name, last_name, age, email, country, postal_code, true AS added
FROM (
  SELECT customer_first_name AS first_name, customer_last_name AS last_name, customer_age AS age,
         customer_email AS email, customer_country AS country, customer_postal_code AS postal_code,
         row_number() OVER (PARTITION BY customer_email ORDER BY
           customer_first_name ASC NULLS LAST, customer_last_name ASC NULLS LAST, customer_age ASC NULLS LAST,
           customer_email ASC NULLS LAST, customer_country ASC NULLS LAST, customer_postal_code ASC NULLS LAST) AS rn
  FROM raw_data_delta) t
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.email IS NOT DISTINCT FROM t.email)
