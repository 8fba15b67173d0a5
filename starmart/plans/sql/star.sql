dim_customer AS (
  SELECT row_number() OVER (ORDER BY email ASC NULLS LAST) AS customer_id,
         first_name, last_name, age, email, country, postal_code
  FROM (
    SELECT customer_first_name AS first_name, customer_last_name AS last_name, customer_age AS age,
           customer_email AS email, customer_country AS country, customer_postal_code AS postal_code,
           row_number() OVER (PARTITION BY customer_email ORDER BY
             customer_first_name ASC NULLS LAST, customer_last_name ASC NULLS LAST, customer_age ASC NULLS LAST,
             customer_email ASC NULLS LAST, customer_country ASC NULLS LAST, customer_postal_code ASC NULLS LAST) AS rn
    FROM raw_data) t
  WHERE rn = 1
),
dim_seller AS (
  SELECT row_number() OVER (ORDER BY email ASC NULLS LAST) AS seller_id,
         first_name, last_name, email, country, postal_code
  FROM (
    SELECT seller_first_name AS first_name, seller_last_name AS last_name, seller_email AS email,
           seller_country AS country, seller_postal_code AS postal_code,
           row_number() OVER (PARTITION BY seller_email ORDER BY
             seller_first_name ASC NULLS LAST, seller_last_name ASC NULLS LAST, seller_email ASC NULLS LAST,
             seller_country ASC NULLS LAST, seller_postal_code ASC NULLS LAST) AS rn
    FROM raw_data) t
  WHERE rn = 1
),
dim_product AS (
  SELECT row_number() OVER (ORDER BY product_name ASC NULLS LAST, category ASC NULLS LAST, price ASC NULLS LAST,
           stock_quantity ASC NULLS LAST, review_rating ASC NULLS LAST, review_comment ASC NULLS LAST) AS product_id,
         product_name, category, price, stock_quantity, review_rating, review_comment
  FROM (
    SELECT DISTINCT product_name, product_category AS category, product_price AS price,
           product_quantity AS stock_quantity, product_rating AS review_rating, product_description AS review_comment
    FROM raw_data) t
),
dim_store AS (
  SELECT row_number() OVER (ORDER BY email ASC NULLS LAST) AS store_id,
         store_name, location, city, state, country, phone, email
  FROM (
    SELECT store_name, store_location AS location, store_city AS city, store_state AS state,
           store_country AS country, store_phone AS phone, store_email AS email,
           row_number() OVER (PARTITION BY store_email ORDER BY
             store_name ASC NULLS LAST, store_location ASC NULLS LAST, store_city ASC NULLS LAST,
             store_state ASC NULLS LAST, store_country ASC NULLS LAST, store_phone ASC NULLS LAST,
             store_email ASC NULLS LAST) AS rn
    FROM raw_data) t
  WHERE rn = 1
),
dim_supplier AS (
  SELECT row_number() OVER (ORDER BY email ASC NULLS LAST) AS supplier_id,
         supplier_name, contact_name, country, email, phone
  FROM (
    SELECT supplier_name, supplier_contact AS contact_name, supplier_country AS country,
           supplier_email AS email, supplier_phone AS phone,
           row_number() OVER (PARTITION BY supplier_email ORDER BY
             supplier_name ASC NULLS LAST, supplier_contact ASC NULLS LAST, supplier_country ASC NULLS LAST,
             supplier_email ASC NULLS LAST, supplier_phone ASC NULLS LAST) AS rn
    FROM raw_data) t
  WHERE rn = 1
),
fact_sales AS (
  SELECT row_number() OVER (ORDER BY customer_id ASC NULLS LAST, seller_id ASC NULLS LAST,
           product_id ASC NULLS LAST, store_id ASC NULLS LAST, supplier_id ASC NULLS LAST,
           sale_date ASC NULLS LAST, quantity ASC NULLS LAST, total_price ASC NULLS LAST) AS fact_id,
         customer_id, seller_id, product_id, store_id, supplier_id, sale_date, quantity, total_price
  FROM (
    SELECT c.customer_id, se.seller_id, p.product_id, st.store_id, su.supplier_id,
           r.sale_date, r.sale_quantity AS quantity, r.sale_total_price AS total_price
    FROM raw_data r
    LEFT JOIN dim_customer c ON r.customer_email = c.email
    LEFT JOIN dim_seller se ON r.seller_email = se.email
    LEFT JOIN dim_store st ON r.store_email = st.email
    LEFT JOIN dim_supplier su ON r.supplier_email = su.email
    LEFT JOIN dim_product p ON r.product_name = p.product_name AND r.product_category = p.category
      AND r.product_price = p.price AND r.product_quantity = p.stock_quantity
      AND r.product_rating = p.review_rating AND r.product_description = p.review_comment
  ) t
),
