-- uses: star
SELECT 'dim_customer' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_customer
UNION ALL SELECT 'dim_seller', CAST(count(*) AS BIGINT) FROM dim_seller
UNION ALL SELECT 'dim_product', CAST(count(*) AS BIGINT) FROM dim_product
UNION ALL SELECT 'dim_store', CAST(count(*) AS BIGINT) FROM dim_store
UNION ALL SELECT 'dim_supplier', CAST(count(*) AS BIGINT) FROM dim_supplier
UNION ALL SELECT 'fact_sales', CAST(count(*) AS BIGINT) FROM fact_sales
