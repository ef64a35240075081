FROM amount_outliers UNION ALL FROM high_discounts UNION ALL FROM dormant_customers
