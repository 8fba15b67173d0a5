-- uses: star
WITH named AS (SELECT customer_id, email, lower(trim(email, ' ' || chr(9) || chr(10) || chr(13))) AS mailbox FROM dim_customer)
SELECT customer_id, email,
       CASE WHEN coalesce(mailbox, '') = '' THEN customer_id ELSE min(customer_id) OVER (PARTITION BY mailbox) END AS master_customer_id
FROM named
