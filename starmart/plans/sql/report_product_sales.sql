-- uses: star
WITH g AS (
  SELECT p.product_name, p.category,
         CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
         sum(f.total_price) AS total_revenue,
         sum(CAST(p.review_rating * 100 AS BIGINT)) AS rs, count(p.review_rating) AS rn,
         count(*) AS reviews_count
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY p.product_name, p.category
)
SELECT product_name, category, total_quantity, CAST(total_revenue AS DOUBLE) AS total_revenue,
       CAST(sign(rs) * ((2 * abs(rs) * 10000 + rn) // (2 * nullif(rn, 0))) / 1000000.0 AS DOUBLE) AS avg_rating,
       reviews_count
FROM g
ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS LAST, category ASC NULLS LAST
LIMIT 10
