SELECT 'STG_CUSTOMERS' AS table_name, customer_id::TEXT AS record_id,
       'DORMANT_CUSTOMER' AS anomaly_type,
       'Tenure >365 days with no orders in last 90 days' AS details
FROM dim_customers
WHERE customer_tenure_days > 365 AND (days_since_last_order <= 90) IS NOT TRUE
