SELECT 'STG_ORDER_ITEMS' AS table_name, order_item_id::TEXT AS record_id,
       'HIGH_DISCOUNT' AS anomaly_type,
       format('Discount {}% exceeds 50% threshold (order_item_id={})',
              discount_pct::TEXT, order_item_id) AS details
FROM stg_order_items WHERE discount_pct > 50
