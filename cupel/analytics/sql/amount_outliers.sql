SELECT 'STG_ORDERS' AS table_name, order_id::TEXT AS record_id, 'AMOUNT_OUTLIER' AS anomaly_type,
       concat('Amount $', total_amount, ' outside IQR bounds [$', low::DECIMAL(18, 2), ', $',
              high::DECIMAL(18, 2), ']') AS details
FROM stg_orders
JOIN (
    SELECT q[1] - 1.5 * (q[2] - q[1]) AS low, q[2] + 1.5 * (q[2] - q[1]) AS high
    FROM (SELECT quantile_cont(total_amount::DOUBLE, [0.25, 0.75])::DECIMAL(24, 4)[] AS q
          FROM stg_orders)
) ON total_amount NOT BETWEEN low AND high
