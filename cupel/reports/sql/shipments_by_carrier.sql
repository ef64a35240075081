SELECT carrier, count(*) AS shipment_count FROM stg_shipments GROUP BY ALL
