SELECT count(*) AS total_shipments,
       avg(if(status = 'DELIVERED' AND delivery_days <= 7, 100, 0))
           ::DECIMAL(28, 10)::DECIMAL(18, 1) AS on_time_rate,
       avg(delivery_days)::DECIMAL(28, 10)::DECIMAL(18, 1) AS avg_delivery_days
FROM stg_shipments WHERE delivery_date NOTNULL
