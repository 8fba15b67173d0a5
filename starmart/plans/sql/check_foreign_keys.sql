-- uses: star
SELECT 'customer_id' AS key_column, 'dim_customer' AS dimension,
       CAST(count(*) FILTER (WHERE f.customer_id IS NULL) AS BIGINT) AS null_keys,
       CAST(count(*) FILTER (WHERE f.customer_id IS NOT NULL AND f.customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)) AS BIGINT) AS orphan_keys
FROM fact_sales f
UNION ALL
SELECT 'seller_id', 'dim_seller',
       CAST(count(*) FILTER (WHERE f.seller_id IS NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE f.seller_id IS NOT NULL AND f.seller_id NOT IN (SELECT seller_id FROM dim_seller WHERE seller_id IS NOT NULL)) AS BIGINT)
FROM fact_sales f
UNION ALL
SELECT 'product_id', 'dim_product',
       CAST(count(*) FILTER (WHERE f.product_id IS NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE f.product_id IS NOT NULL AND f.product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)) AS BIGINT)
FROM fact_sales f
UNION ALL
SELECT 'store_id', 'dim_store',
       CAST(count(*) FILTER (WHERE f.store_id IS NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE f.store_id IS NOT NULL AND f.store_id NOT IN (SELECT store_id FROM dim_store WHERE store_id IS NOT NULL)) AS BIGINT)
FROM fact_sales f
UNION ALL
SELECT 'supplier_id', 'dim_supplier',
       CAST(count(*) FILTER (WHERE f.supplier_id IS NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE f.supplier_id IS NOT NULL AND f.supplier_id NOT IN (SELECT supplier_id FROM dim_supplier WHERE supplier_id IS NOT NULL)) AS BIGINT)
FROM fact_sales f
