SELECT carrier, shipment_status, shipping_speed, count(*) AS shipment_count,
       avg(delivery_days) AS avg_delivery_days, avg(days_order_to_ship) AS avg_days_to_ship,
       count(*) FILTER (is_delayed) AS delayed_count,
       count(*) FILTER (is_delivered) AS delivered_count
FROM fact_shipment_performance GROUP BY ALL
