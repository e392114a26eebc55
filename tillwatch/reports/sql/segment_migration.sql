-- uses: stg_customer_profiles, stg_orders
WITH snapshots AS (
    SELECT customer_id, load_month, unnest([0, 1]) AS months_later
    FROM (
        SELECT customer_id, unnest((SELECT list(DISTINCT date_trunc('month', created_at)::date) FROM raw_orders))
            AS load_month
        FROM stg_customer_profiles
    )
    WHERE load_month IS NOT NULL
),
segments AS (
    SELECT
        snapshots.*,
        CASE
            WHEN sum(line_total) >= 2000 AND count(DISTINCT cart_id) >= 5 THEN 'premium'
            WHEN sum(line_total) >= 500 AND count(DISTINCT cart_id) >= 2 THEN 'regular'
            ELSE 'new'
        END AS segment
    FROM snapshots
    LEFT JOIN stg_orders AS lines
        ON lines.customer_id = snapshots.customer_id AND created_at < load_month + to_months(months_later)
    GROUP BY ALL
)
SELECT load_month, earlier.segment AS from_segment, later.segment AS to_segment, count(*) AS customers
FROM segments AS earlier
JOIN segments AS later USING (customer_id, load_month)
WHERE earlier.months_later = 0 AND later.months_later = 1
GROUP BY ALL
