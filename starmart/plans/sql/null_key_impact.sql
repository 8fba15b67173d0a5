-- uses: star
SELECT 'customer_id' AS key_column, CAST(count(*) AS BIGINT) AS facts_without_key,
       CAST(sum(total_price) AS DOUBLE) AS revenue_without_key
FROM fact_sales WHERE customer_id IS NULL
UNION ALL SELECT 'seller_id', CAST(count(*) AS BIGINT), CAST(sum(total_price) AS DOUBLE) FROM fact_sales WHERE seller_id IS NULL
UNION ALL SELECT 'product_id', CAST(count(*) AS BIGINT), CAST(sum(total_price) AS DOUBLE) FROM fact_sales WHERE product_id IS NULL
UNION ALL SELECT 'store_id', CAST(count(*) AS BIGINT), CAST(sum(total_price) AS DOUBLE) FROM fact_sales WHERE store_id IS NULL
UNION ALL SELECT 'supplier_id', CAST(count(*) AS BIGINT), CAST(sum(total_price) AS DOUBLE) FROM fact_sales WHERE supplier_id IS NULL
