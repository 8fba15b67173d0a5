-- uses: star
WITH active AS (
  SELECT DISTINCT customer_id, year(sale_date) * 12 + month(sale_date) - 1 AS month
  FROM fact_sales WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL),
laid AS (SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort FROM active),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS customers FROM laid GROUP BY cohort)
SELECT CAST(cohort // 12 AS int) AS cohort_year, CAST(cohort % 12 + 1 AS int) AS cohort_month,
       CAST(month - cohort AS int) AS months_since, any_value(customers) AS cohort_customers,
       count(*) AS active_customers, count(*) / any_value(customers) AS retention
FROM laid JOIN sizes USING (cohort)
GROUP BY cohort, month
