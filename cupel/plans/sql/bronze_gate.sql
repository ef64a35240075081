WITH repeated AS (SELECT feed, id FROM bronze_ids GROUP BY ALL HAVING count(*) > 1)
SELECT *, observed = 0 AS passed
FROM (VALUES
    (1, 'orders rows without order_id or customer_id',
        (SELECT count(*) FROM bronze_orders WHERE order_id ISNULL OR customer_id ISNULL)),
    (2, 'customers rows without customer_id or email',
        (SELECT count(*) FROM bronze_customers WHERE customer_id ISNULL OR email ISNULL)),
    (3, 'empty bronze tables', (SELECT 6 - count(DISTINCT feed) FROM bronze_ids)),
    (4, 'repeated ids in orders', (SELECT count(*) FROM repeated WHERE feed = 'orders')),
    (5, 'repeated ids in customers', (SELECT count(*) FROM repeated WHERE feed = 'customers')),
    (6, 'repeated ids in products', (SELECT count(*) FROM repeated WHERE feed = 'products'))
) checks(check_no, check_name, observed)
