-- uses: dash_vip_analysis
SELECT retention_status, customer_tier, customers, revenue AS at_risk_revenue FROM dash_vip_analysis
