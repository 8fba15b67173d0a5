-- uses: star
WITH g AS (
  SELECT p.product_name, p.category,
         count(*) AS reviews_count, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
         sum(f.total_price) AS total_revenue,
         sum(CAST(p.review_rating * 100 AS BIGINT)) AS rs, count(p.review_rating) AS rn
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY p.product_name, p.category
), a AS (
  SELECT *, CAST(sign(rs) * ((2 * abs(rs) * 10000 + rn) // (2 * nullif(rn, 0))) / 1000000.0 AS DECIMAL(18,6)) AS r6
  FROM g
)
SELECT product_name, category, CAST(r6 AS DOUBLE) AS avg_rating,
       CASE WHEN r6 >= 4.5 THEN 'High' WHEN r6 <= 2.5 THEN 'Low' ELSE 'Medium' END AS rating_position,
       reviews_count, total_quantity, CAST(total_revenue AS DOUBLE) AS total_revenue,
       CAST(r6 * total_quantity AS DOUBLE) AS rating_sales_relation
FROM a
