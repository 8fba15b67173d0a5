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
x AS (SELECT CAST(r6 AS DOUBLE) AS x, CAST(total_quantity AS DOUBLE) AS y FROM a
      WHERE r6 IS NOT NULL AND total_quantity IS NOT NULL)
SELECT count(*) AS product_count,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0
            THEN round(covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)), 6) END AS correlation
FROM x
