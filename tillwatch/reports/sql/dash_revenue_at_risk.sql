-- uses: dash_vip_analysis
SELECT retention_status, sum(customers)::bigint AS customers, sum(revenue)::decimal(30,2) AS revenue_at_risk
FROM dash_vip_analysis
WHERE retention_status <> 'Stable'
GROUP BY ALL
