-- uses: refreshed_customers, mask_users
SELECT customers.* REPLACE (
    coalesce(masked.first_name, '') AS first_name,
    coalesce(masked.last_name, '') AS last_name,
    coalesce(masked.email, '') AS email,
    coalesce(masked.phone, '') AS phone)
FROM refreshed_customers AS customers
JOIN (SELECT * FROM mask_users QUALIFY doc_seq = max(doc_seq) OVER (PARTITION BY id)) AS masked ON id = customer_id
