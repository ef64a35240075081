-- DuckDB divides in floating point; the first of two casts clears the noise before rounding.
SELECT order_item_id, order_id, product_id, quantity, unit_price, rebate AS discount,
       (gross - rebate)::DECIMAL(38, 2) AS line_total,
       if(gross = 0, 0, 100 * rebate / gross)::DECIMAL(28, 10)::DECIMAL(18, 2) AS discount_pct,
       rebate > 0 AS is_discounted,
       (line_total - quantity * ifnull(cost_price, 0))::DECIMAL(38, 2) AS item_margin
FROM (
    SELECT *, quantity * unit_price AS gross, ifnull(discount, 0)::DECIMAL(10, 2) AS rebate
    FROM bronze_order_items
    WHERE order_item_id NOTNULL AND order_id NOTNULL AND quantity > 0 AND unit_price >= 0)
LEFT JOIN bronze_products USING (product_id)
