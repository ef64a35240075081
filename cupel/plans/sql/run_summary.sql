SELECT 'BRONZE' AS layer, upper(feed) AS table_name, count(*) AS row_count
FROM bronze_ids GROUP BY feed
UNION ALL SELECT upper(layer), upper(model), row_count FROM rebuild_models
UNION ALL SELECT 'GOLD', 'CUSTOMER_RFM_SCORES', count(*) FROM rfm_scores
