"""Input table schemas. Timestamps are timezone-naive and represent UTC."""

USER_FIELDS = """
    id bigint, first_name string, last_name string, email string, phone string,
    birth_date string, age int, gender string, university string,
    address struct<address: string, city: string, state: string, country: string, postal_code: string>,
    company struct<name: string, title: string, department: string>,
    bank struct<card_type: string, card_number: string, iban: string>
"""

CART_FIELDS = """
    id bigint, user_id bigint,
    products array<struct<
        id: bigint, title: string, category: string, quantity: int, price: double, discount_percentage: double
    >>
"""

SCHEMAS = {
    # One row per attempt to fetch an API page; retries of the same page share a request_id.
    "api_responses": """
        response_id bigint, request_id bigint, endpoint string, fetched_at timestamp_ntz,
        http_status int, body string
    """,
    # Parsed documents; doc_seq is their arrival order.
    "api_users": f"doc_seq bigint, {USER_FIELDS}",
    "api_carts": f"doc_seq bigint, {CART_FIELDS}",
    "raw_customers": """
        customer_id bigint, first_name string, last_name string, email string, phone string,
        birth_date string, age int, gender string,
        city string, state string, country string, postal_code string, full_address string,
        company_name string, job_title string, department string, university string,
        card_type string, card_last_4 string, iban_country string,
        created_at timestamp_ntz, updated_at timestamp_ntz
    """,
    # One row per cart line, not per order.
    "raw_orders": """
        order_id bigint, cart_id bigint, customer_id bigint, product_id bigint,
        product_name string, product_category string, quantity int, price decimal(10,2),
        discount_percentage decimal(5,2), line_total decimal(10,2), region string, created_at timestamp_ntz
    """,
    # Payment attempts; rows with the same checkout_id are exact duplicates.
    "checkouts": """
        checkout_id bigint, cart_id bigint, customer_id bigint, event_at timestamp_ntz,
        received_at timestamp_ntz, amount decimal(12,2), latitude double, longitude double, device_token string
    """,
    # One row per payment provider notification; the highest notice_id per attempt takes precedence.
    "payment_outcomes": "notice_id bigint, checkout_id bigint, outcome string, notified_at timestamp_ntz",
    # One row per customer investigation; is_fraud is null while the case is open.
    "fraud_cases": "case_id bigint, customer_id bigint, is_fraud boolean, decided_at timestamp_ntz",
    # Completed task runs; rows with the same log_id are exact duplicates.
    "task_runs": """
        log_id bigint, task_id string, logged_at timestamp_ntz,
        execution_time_minutes double, records_processed bigint
    """,
    "job_costs": """
        cost_id bigint, job_name string, execution_date timestamp_ntz, cost_usd decimal(10,4),
        compute_time_minutes int, records_processed int, created_at timestamp_ntz
    """,
}
