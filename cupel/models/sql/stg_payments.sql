SELECT payment_id, order_id, method AS payment_method,
       CASE WHEN method IN ('credit_card', 'debit_card') THEN 'CARD'
            WHEN method IN ('paypal', 'google_pay') THEN 'DIGITAL'
            WHEN method = 'gift_card' THEN 'GIFT_CARD' ELSE 'OTHER' END AS payment_method_group,
       amount, payment_date, result AS status, (result = 'COMPLETED') IS TRUE AS is_successful,
       (payment_date - order_date)::INT AS days_to_payment
FROM (
    SELECT *, lower(trim(payment_method, ' ')) AS method, upper(trim(status, ' ')) AS result
    FROM bronze_payments
    WHERE payment_id NOTNULL AND order_id NOTNULL AND amount >= 0)
LEFT JOIN bronze_orders USING (order_id)
