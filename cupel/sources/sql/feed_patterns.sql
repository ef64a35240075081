SELECT feed, if(feed = 'orders', '.*orders[_v0-9]*[.]csv', '.*' || feed || '.*[.]csv') AS pattern
FROM unnest(['customers', 'orders', 'order_items', 'products', 'payments', 'shipments']) t(feed)
