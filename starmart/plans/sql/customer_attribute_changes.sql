WITH o AS (
  SELECT * FROM (
    SELECT customer_email AS email, customer_first_name AS first_name, customer_last_name AS last_name,
           customer_age AS age, customer_country AS country, customer_postal_code AS postal_code,
           row_number() OVER (PARTITION BY customer_email ORDER BY customer_first_name NULLS LAST,
             customer_last_name NULLS LAST, customer_age NULLS LAST, customer_country NULLS LAST,
             customer_postal_code NULLS LAST) AS rn
    FROM raw_data WHERE customer_email IS NOT NULL) WHERE rn = 1
), n AS (
  SELECT * FROM (
    SELECT customer_email AS email, customer_first_name AS first_name, customer_last_name AS last_name,
           customer_age AS age, customer_country AS country, customer_postal_code AS postal_code,
           row_number() OVER (PARTITION BY customer_email ORDER BY customer_first_name NULLS LAST,
             customer_last_name NULLS LAST, customer_age NULLS LAST, customer_country NULLS LAST,
             customer_postal_code NULLS LAST) AS rn
    FROM raw_data_delta WHERE customer_email IS NOT NULL) WHERE rn = 1
), u AS (
  SELECT o.email, 'first_name' AS attribute, o.first_name AS old_value, n.first_name AS new_value FROM o JOIN n USING (email)
  UNION ALL SELECT o.email, 'last_name', o.last_name, n.last_name FROM o JOIN n USING (email)
  UNION ALL SELECT o.email, 'age', CAST(o.age AS VARCHAR), CAST(n.age AS VARCHAR) FROM o JOIN n USING (email)
  UNION ALL SELECT o.email, 'country', o.country, n.country FROM o JOIN n USING (email)
  UNION ALL SELECT o.email, 'postal_code', o.postal_code, n.postal_code FROM o JOIN n USING (email)
)
SELECT * FROM u WHERE old_value IS DISTINCT FROM new_value
