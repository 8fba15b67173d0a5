-- uses: star
SELECT c.customer_id, c.email, max(f.sale_date) AS last_sale_date,
       CAST(date_diff('day', max(f.sale_date), (SELECT max(sale_date) FROM fact_sales)) AS INTEGER) AS recency_days,
       count(*) AS frequency, CAST(sum(f.total_price) AS DOUBLE) AS monetary
FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.customer_id, c.email
