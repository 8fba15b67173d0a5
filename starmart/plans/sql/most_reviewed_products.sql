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
),
m AS (
  SELECT p.product_id, p.product_name, p.category, max(r.product_reviews) AS max_reviews
  FROM dim_product p JOIN raw_data r
    ON r.product_name = p.product_name AND r.product_category = p.category AND r.product_price = p.price
   AND r.product_quantity = p.stock_quantity AND r.product_rating = p.review_rating
   AND r.product_description = p.review_comment
  GROUP BY p.product_id, p.product_name, p.category
), t AS (
  SELECT product_name, category, CAST(sum(max_reviews) AS BIGINT) AS total_reviews FROM m GROUP BY 1, 2
)
SELECT t.product_name, t.category, CAST(a.r6 AS DOUBLE) AS avg_rating, t.total_reviews
FROM t LEFT JOIN a ON t.product_name IS NOT DISTINCT FROM a.product_name AND t.category IS NOT DISTINCT FROM a.category
ORDER BY total_reviews DESC NULLS LAST, product_name ASC NULLS LAST, category ASC NULLS LAST
LIMIT 10
