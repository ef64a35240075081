SELECT shipment_id, order_id, upper(trim(carrier, ' ')) AS carrier,
       trim(tracking_number, ' ') AS tracking_number, ship_date, delivery_date,
       upper(trim(status, ' ')) AS status,
       (delivery_date::DATE - ship_date::DATE)::INT AS delivery_days,
       (delivery_days > 7) IS TRUE AS is_delayed,
       (upper(trim(status, ' ')) = 'DELIVERED') IS TRUE AS is_delivered,
       CASE WHEN delivery_days ISNULL THEN 'PENDING' WHEN delivery_days <= 1 THEN 'SAME_DAY'
            WHEN delivery_days <= 3 THEN 'FAST' WHEN delivery_days <= 7 THEN 'STANDARD'
            ELSE 'SLOW' END AS shipping_speed
FROM bronze_shipments
WHERE shipment_id NOTNULL AND order_id NOTNULL AND ship_date NOTNULL
