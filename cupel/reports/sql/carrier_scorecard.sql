SELECT carrier, sum(shipment_count)::BIGINT AS shipment_count,
       sum(delivered_count)::BIGINT AS delivered_count,
       sum(delayed_count)::BIGINT AS delayed_count, avg(avg_delivery_days) AS avg_delivery_days,
       100 * sum(delivered_count - delayed_count) / greatest(sum(delivered_count), 1) AS on_time_pct
FROM shipment_breakdown WHERE carrier NOTNULL GROUP BY carrier
