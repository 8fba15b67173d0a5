-- uses: star
SELECT table_name, key_column,
       CAST(count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS BIGINT) AS duplicate_keys,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_keys
FROM (
  SELECT 'dim_customer' AS table_name, 'customer_id' AS key_column, customer_id AS k, count(*) AS n FROM dim_customer GROUP BY customer_id
  UNION ALL SELECT 'dim_seller', 'seller_id', seller_id, count(*) FROM dim_seller GROUP BY seller_id
  UNION ALL SELECT 'dim_product', 'product_id', product_id, count(*) FROM dim_product GROUP BY product_id
  UNION ALL SELECT 'dim_store', 'store_id', store_id, count(*) FROM dim_store GROUP BY store_id
  UNION ALL SELECT 'dim_supplier', 'supplier_id', supplier_id, count(*) FROM dim_supplier GROUP BY supplier_id
  UNION ALL SELECT 'fact_sales', 'fact_id', fact_id, count(*) FROM fact_sales GROUP BY fact_id
) t
GROUP BY table_name, key_column
