WITH RECURSIVE contacts AS (
    SELECT customer_id,
           unnest(['e' || email, 'p' || regexp_replace(phone, '[^0-9]', '', 'g')]) AS contact
    FROM stg_customers),
reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM stg_customers
    UNION
    SELECT reached.customer_id, b.customer_id
    FROM reached JOIN contacts a ON a.customer_id = other JOIN contacts b USING (contact)
    WHERE len(contact) > 1)
SELECT customer_id, min(other) AS group_id, count(DISTINCT other) AS group_size
FROM reached GROUP BY customer_id
