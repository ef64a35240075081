SELECT *, value = 0 AS passed
FROM (
    SELECT 'NO_NULL_' || upper(feed[:-2]) || '_IDS' AS expectation, upper(feed) AS table_name,
           count(*) - count(id) AS value
    FROM bronze_ids GROUP BY feed
    UNION ALL
    SELECT 'NO_DUPLICATE_' || upper(feed[:-2]) || '_IDS', upper(feed),
           count(id) - count(DISTINCT id)
    FROM bronze_ids WHERE feed <> 'payments' GROUP BY feed
    UNION ALL
    SELECT 'ALL_AMOUNTS_POSITIVE', 'ORDERS', count(*) FROM bronze_orders WHERE total_amount < 0
    UNION ALL
    SELECT 'ALL_PAYMENT_AMOUNTS_POSITIVE', 'PAYMENTS', count(*)
    FROM bronze_payments WHERE amount < 0
    UNION ALL
    SELECT 'ALL_ORDERS_HAVE_CUSTOMERS', 'ORDERS', count(customer_id)
    FROM bronze_orders ANTI JOIN bronze_customers USING (customer_id))
