SELECT 'carrier' AS dimension, carrier AS label, shipment_count,
       (SELECT count(*) FROM fact_shipment_performance f
        WHERE f.carrier IS NOT DISTINCT FROM s.carrier) AS fact_count
FROM shipments_by_carrier s
UNION ALL
SELECT 'shipping_speed', shipping_speed, shipment_count,
       (SELECT count(*) FROM fact_shipment_performance f WHERE f.shipping_speed = s.shipping_speed)
FROM shipping_speed_mix s
