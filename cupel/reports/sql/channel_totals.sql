SELECT title AS channel, count(order_id) AS order_count
FROM (VALUES ('web', 'Web'), ('mobile', 'Mobile'), ('in-store', 'Instore'), ('phone', 'Phone'))
    known(name, title)
LEFT JOIN fact_sales f ON f.channel = name
GROUP BY title
