-- uses: load_raw_customers, cart_lines, orphan_orders, loaded_lines
SELECT * EXCLUDE (orders_saved), lines_flattened - orphan_lines - orders_saved AS rejected_lines, orders_saved
FROM (
    SELECT
        (SELECT count(*) FROM api_users) AS user_documents,
        (SELECT count(*) FROM api_users WHERE address IS NULL OR company IS NULL OR bank IS NULL) AS users_defaulted,
        (SELECT count(*) FROM load_raw_customers) AS customers_saved,
        (SELECT count(*) FROM api_carts) AS cart_documents,
        (SELECT count(*) FROM api_carts WHERE coalesce(len(products), 0) = 0) AS empty_carts,
        (SELECT count(*) FROM cart_lines) AS lines_flattened,
        (SELECT count(*) FROM orphan_orders) AS orphan_lines,
        (SELECT count(*) FROM loaded_lines) AS orders_saved
)
