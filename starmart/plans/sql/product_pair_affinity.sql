WITH b AS (
  SELECT DISTINCT customer_email AS buyer, product_name AS name, product_category AS category
  FROM raw_data
  WHERE customer_email IS NOT NULL AND product_name IS NOT NULL AND product_category IS NOT NULL
)
SELECT x.name AS a_name, x.category AS a_category, y.name AS b_name, y.category AS b_category, count(*) AS customers
FROM b x JOIN b y ON x.buyer = y.buyer AND (x.name < y.name OR (x.name = y.name AND x.category < y.category))
GROUP BY 1, 2, 3, 4
ORDER BY customers DESC, a_name, a_category, b_name, b_category
LIMIT 100
