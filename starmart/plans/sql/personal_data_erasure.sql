WITH named AS (
    SELECT *, nullif(lower(trim(customer_email, ' ' || chr(9) || chr(10) || chr(13))), '') AS mailbox FROM raw_data
), dated AS (
    SELECT *, CASE WHEN mailbox IS NULL THEN sale_date ELSE max(sale_date) OVER (PARTITION BY mailbox) END AS last_sale,
           max(sale_date) OVER () AS latest
    FROM named
), judged AS (
    SELECT *, coalesce(latest - last_sale > 730, false) AS expired FROM dated
)
SELECT * EXCLUDE (mailbox, last_sale, latest, expired) REPLACE (
    CASE WHEN NOT expired THEN customer_first_name END AS customer_first_name,
    CASE WHEN NOT expired THEN customer_last_name END AS customer_last_name,
    CASE WHEN NOT expired THEN customer_age END AS customer_age,
    CASE WHEN NOT expired THEN customer_email END AS customer_email,
    CASE WHEN NOT expired THEN customer_country END AS customer_country,
    CASE WHEN NOT expired THEN customer_postal_code END AS customer_postal_code,
    CASE WHEN NOT expired THEN customer_pet_type END AS customer_pet_type,
    CASE WHEN NOT expired THEN customer_pet_name END AS customer_pet_name,
    CASE WHEN NOT expired THEN customer_pet_breed END AS customer_pet_breed)
FROM judged
