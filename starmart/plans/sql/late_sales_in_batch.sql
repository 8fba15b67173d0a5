SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       count(*) AS late_rows, CAST(sum(sale_total_price) AS DOUBLE) AS late_revenue
FROM raw_data_delta
WHERE sale_date IS NOT NULL AND sale_date <= (SELECT max(sale_date) FROM raw_data)
GROUP BY 1, 2
