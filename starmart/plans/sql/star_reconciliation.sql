-- uses: star
SELECT (SELECT CAST(count(*) AS BIGINT) FROM raw_data) AS raw_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM fact_sales) AS fact_rows,
       (SELECT CAST(sum(sale_total_price) AS DECIMAL(20,2)) FROM raw_data) AS raw_revenue,
       (SELECT CAST(sum(total_price) AS DECIMAL(20,2)) FROM fact_sales) AS fact_revenue,
       (SELECT CAST(sum(sale_quantity) AS BIGINT) FROM raw_data) AS raw_units,
       (SELECT CAST(sum(quantity) AS BIGINT) FROM fact_sales) AS fact_units
