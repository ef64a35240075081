SELECT c.* EXCLUDE (phone) RENAME (created_at AS customer_since), history.*,
       if(total_orders = 0, 0, 100 * cancelled_orders / total_orders)
           ::DECIMAL(28, 10)::DECIMAL(18, 2) AS cancellation_rate,
       (nullif(last_order_date - first_order_date, 0) / nullif(total_orders - 1, 0))
           ::DECIMAL(28, 10)::DECIMAL(18, 1) AS avg_days_between_orders,
       if(customer_tenure_days > 0, 30 * total_orders / customer_tenure_days, 0)
           ::DECIMAL(28, 10)::DECIMAL(18, 2) AS orders_per_month,
       (SELECT channel FROM stg_orders o WHERE o.customer_id = c.customer_id
        GROUP BY channel ORDER BY count(*) DESC, channel NULLS LAST LIMIT 1) AS preferred_channel,
       cash.*, total_paid - total_refunded AS net_paid,
       CASE WHEN total_orders >= 10 AND lifetime_spend >= 50000 THEN 'PLATINUM'
            WHEN total_orders >= 5 AND lifetime_spend >= 20000 THEN 'GOLD'
            WHEN total_orders >= 2 AND lifetime_spend >= 5000 THEN 'SILVER'
            ELSE 'BRONZE' END AS loyalty_tier
FROM stg_customers c,
LATERAL (
    SELECT count(DISTINCT order_id) AS total_orders,
           ifnull(sum(total_amount), 0) AS lifetime_spend,
           ifnull(avg(total_amount), 0) AS avg_order_value,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date,
           min(days_since_order) AS days_since_last_order,
           count(DISTINCT order_id) FILTER (status = 'COMPLETED') AS completed_orders,
           count(DISTINCT order_id) FILTER (status = 'CANCELLED') AS cancelled_orders,
           count(DISTINCT order_id) FILTER (status = 'RETURNED') AS returned_orders,
           count(*) FILTER (is_high_value) AS high_value_order_count,
           count(*) FILTER (is_weekend_order) AS weekend_order_count
    FROM stg_orders o WHERE o.customer_id = c.customer_id) history,
LATERAL (
    SELECT ifnull(sum(amount) FILTER (p.status = 'COMPLETED'), 0) AS total_paid,
           ifnull(sum(amount) FILTER (p.status = 'REFUNDED'), 0) AS total_refunded
    FROM stg_orders o JOIN stg_payments p USING (order_id)
    WHERE o.customer_id = c.customer_id) cash
