SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_count, count(DISTINCT id) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'customer_first_name' AS column_name, count(*) FILTER (WHERE customer_first_name IS NULL) AS null_count, count(DISTINCT customer_first_name) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'customer_last_name' AS column_name, count(*) FILTER (WHERE customer_last_name IS NULL) AS null_count, count(DISTINCT customer_last_name) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'customer_age' AS column_name, count(*) FILTER (WHERE customer_age IS NULL) AS null_count, count(DISTINCT customer_age) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'customer_email' AS column_name, count(*) FILTER (WHERE customer_email IS NULL) AS null_count, count(DISTINCT customer_email) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'customer_country' AS column_name, count(*) FILTER (WHERE customer_country IS NULL) AS null_count, count(DISTINCT customer_country) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'customer_postal_code' AS column_name, count(*) FILTER (WHERE customer_postal_code IS NULL) AS null_count, count(DISTINCT customer_postal_code) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'customer_pet_type' AS column_name, count(*) FILTER (WHERE customer_pet_type IS NULL) AS null_count, count(DISTINCT customer_pet_type) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'customer_pet_name' AS column_name, count(*) FILTER (WHERE customer_pet_name IS NULL) AS null_count, count(DISTINCT customer_pet_name) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'customer_pet_breed' AS column_name, count(*) FILTER (WHERE customer_pet_breed IS NULL) AS null_count, count(DISTINCT customer_pet_breed) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'seller_first_name' AS column_name, count(*) FILTER (WHERE seller_first_name IS NULL) AS null_count, count(DISTINCT seller_first_name) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'seller_last_name' AS column_name, count(*) FILTER (WHERE seller_last_name IS NULL) AS null_count, count(DISTINCT seller_last_name) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'seller_email' AS column_name, count(*) FILTER (WHERE seller_email IS NULL) AS null_count, count(DISTINCT seller_email) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'seller_country' AS column_name, count(*) FILTER (WHERE seller_country IS NULL) AS null_count, count(DISTINCT seller_country) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'seller_postal_code' AS column_name, count(*) FILTER (WHERE seller_postal_code IS NULL) AS null_count, count(DISTINCT seller_postal_code) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'product_name' AS column_name, count(*) FILTER (WHERE product_name IS NULL) AS null_count, count(DISTINCT product_name) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'product_category' AS column_name, count(*) FILTER (WHERE product_category IS NULL) AS null_count, count(DISTINCT product_category) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'product_price' AS column_name, count(*) FILTER (WHERE product_price IS NULL) AS null_count, count(DISTINCT product_price) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'product_quantity' AS column_name, count(*) FILTER (WHERE product_quantity IS NULL) AS null_count, count(DISTINCT product_quantity) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'sale_date' AS column_name, count(*) FILTER (WHERE sale_date IS NULL) AS null_count, count(DISTINCT sale_date) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'sale_quantity' AS column_name, count(*) FILTER (WHERE sale_quantity IS NULL) AS null_count, count(DISTINCT sale_quantity) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'sale_total_price' AS column_name, count(*) FILTER (WHERE sale_total_price IS NULL) AS null_count, count(DISTINCT sale_total_price) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'store_name' AS column_name, count(*) FILTER (WHERE store_name IS NULL) AS null_count, count(DISTINCT store_name) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'store_location' AS column_name, count(*) FILTER (WHERE store_location IS NULL) AS null_count, count(DISTINCT store_location) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'store_city' AS column_name, count(*) FILTER (WHERE store_city IS NULL) AS null_count, count(DISTINCT store_city) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'store_state' AS column_name, count(*) FILTER (WHERE store_state IS NULL) AS null_count, count(DISTINCT store_state) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'store_country' AS column_name, count(*) FILTER (WHERE store_country IS NULL) AS null_count, count(DISTINCT store_country) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'store_phone' AS column_name, count(*) FILTER (WHERE store_phone IS NULL) AS null_count, count(DISTINCT store_phone) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'store_email' AS column_name, count(*) FILTER (WHERE store_email IS NULL) AS null_count, count(DISTINCT store_email) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'pet_category' AS column_name, count(*) FILTER (WHERE pet_category IS NULL) AS null_count, count(DISTINCT pet_category) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'product_weight' AS column_name, count(*) FILTER (WHERE product_weight IS NULL) AS null_count, count(DISTINCT product_weight) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'product_color' AS column_name, count(*) FILTER (WHERE product_color IS NULL) AS null_count, count(DISTINCT product_color) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'product_size' AS column_name, count(*) FILTER (WHERE product_size IS NULL) AS null_count, count(DISTINCT product_size) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'product_brand' AS column_name, count(*) FILTER (WHERE product_brand IS NULL) AS null_count, count(DISTINCT product_brand) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'product_material' AS column_name, count(*) FILTER (WHERE product_material IS NULL) AS null_count, count(DISTINCT product_material) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'product_description' AS column_name, count(*) FILTER (WHERE product_description IS NULL) AS null_count, count(DISTINCT product_description) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'product_rating' AS column_name, count(*) FILTER (WHERE product_rating IS NULL) AS null_count, count(DISTINCT product_rating) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'product_reviews' AS column_name, count(*) FILTER (WHERE product_reviews IS NULL) AS null_count, count(DISTINCT product_reviews) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'product_release_date' AS column_name, count(*) FILTER (WHERE product_release_date IS NULL) AS null_count, count(DISTINCT product_release_date) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'product_expiry_date' AS column_name, count(*) FILTER (WHERE product_expiry_date IS NULL) AS null_count, count(DISTINCT product_expiry_date) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'supplier_name' AS column_name, count(*) FILTER (WHERE supplier_name IS NULL) AS null_count, count(DISTINCT supplier_name) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'supplier_contact' AS column_name, count(*) FILTER (WHERE supplier_contact IS NULL) AS null_count, count(DISTINCT supplier_contact) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'supplier_email' AS column_name, count(*) FILTER (WHERE supplier_email IS NULL) AS null_count, count(DISTINCT supplier_email) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'supplier_phone' AS column_name, count(*) FILTER (WHERE supplier_phone IS NULL) AS null_count, count(DISTINCT supplier_phone) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'supplier_address' AS column_name, count(*) FILTER (WHERE supplier_address IS NULL) AS null_count, count(DISTINCT supplier_address) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'supplier_city' AS column_name, count(*) FILTER (WHERE supplier_city IS NULL) AS null_count, count(DISTINCT supplier_city) AS distinct_count, count(*) AS row_count FROM raw_data
UNION ALL
SELECT 'supplier_country' AS column_name, count(*) FILTER (WHERE supplier_country IS NULL) AS null_count, count(DISTINCT supplier_country) AS distinct_count, count(*) AS row_count FROM raw_data
