-- uses: star
WITH m AS (
  SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
         year(sale_date) * 12 + month(sale_date) - 1 AS period, sum(total_price) AS revenue
  FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY 1, 2, 3
), j AS (
  SELECT m.year, m.month, m.revenue, p.revenue AS previous_revenue, m.revenue - p.revenue AS change
  FROM m LEFT JOIN m p ON p.period = m.period - 1
), c AS (
  SELECT *, CAST(change * 100 AS HUGEINT) AS a, CAST(previous_revenue * 100 AS HUGEINT) AS b FROM j
)
SELECT year, month, CAST(revenue AS DOUBLE) AS revenue, CAST(previous_revenue AS DOUBLE) AS previous_revenue,
       CAST(change AS DOUBLE) AS change,
       CASE WHEN b <> 0 THEN CAST(sign(a) * sign(b) * ((2 * abs(a) * 1000000 + abs(b)) // (2 * abs(b))) / 1000000.0 AS DOUBLE) END AS change_ratio
FROM c
