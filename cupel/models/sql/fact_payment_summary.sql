SELECT order_id, customer_id, order_date, status AS order_status, channel,
       total_amount AS order_total, attempts.*,
       CASE WHEN failed_payments > 0 THEN if(completed_payments > 0, 'RECOVERED', 'ALL_FAILED')
            WHEN refunded_payments > 0 THEN 'REFUNDED'
            WHEN completed_payments > 0 THEN 'CLEAN' ELSE 'NO_PAYMENT' END AS payment_outcome
FROM stg_orders o,
LATERAL (
    SELECT count(*) AS total_payment_attempts,
           count(*) FILTER (p.status = 'COMPLETED') AS completed_payments,
           count(*) FILTER (p.status = 'FAILED') AS failed_payments,
           count(*) FILTER (p.status = 'REFUNDED') AS refunded_payments,
           count(*) FILTER (p.status = 'PENDING') AS pending_payments,
           ifnull(sum(amount), 0) AS total_amount_attempted,
           ifnull(sum(amount) FILTER (p.status = 'COMPLETED'), 0) AS total_amount_completed,
           ifnull(sum(amount) FILTER (p.status = 'FAILED'), 0) AS total_amount_failed,
           ifnull(sum(amount) FILTER (p.status = 'REFUNDED'), 0) AS total_amount_refunded,
           ifnull(avg(100 * is_successful::INT), 0)
               ::DECIMAL(28, 10)::DECIMAL(18, 2) AS payment_success_rate,
           array_to_string(list_sort(list_distinct(list(payment_method))), ', ')
               AS payment_methods_used,
           array_to_string(list_sort(list_distinct(list(payment_method_group))), ', ')
               AS payment_groups_used,
           min(payment_date) AS first_payment_date, max(payment_date) AS last_payment_date
    FROM stg_payments p WHERE p.order_id = o.order_id) attempts
