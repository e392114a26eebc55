SELECT
    customer_id,
    regexp_replace(trim(regexp_replace(full_address, '[\pZ\t-\r\x85]+', ' ', 'g'), ' '), '^[^ ]+', '***')
        AS masked_address
FROM raw_customers
