-- uses: star
WITH g AS (
  SELECT c.customer_id, c.first_name, c.last_name, c.email, c.country,
         count(*) AS total_orders, sum(f.total_price) AS total_spent,
         sum(CAST(f.total_price * 100 AS BIGINT)) AS s, count(f.total_price) AS n
  FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id
  GROUP BY c.customer_id, c.first_name, c.last_name, c.email, c.country
)
SELECT customer_id, first_name, last_name, email, country, total_orders,
       CAST(total_spent AS DOUBLE) AS total_spent,
       CAST(sign(s) * ((2 * abs(s) * 10000 + n) // (2 * nullif(n, 0))) / 1000000.0 AS DOUBLE) AS avg_check,
       concat_ws(' ', first_name, last_name) AS customer_name
FROM g
