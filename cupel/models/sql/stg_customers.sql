SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
       email, regexp_extract(email, '@([^@]*)', 1) AS email_domain,
       phone, city, state, zip_code, segment, created_at,
       (DATE '2024-06-30' - created_at::DATE)::INT AS customer_tenure_days,
       (customer_tenure_days <= 365) IS TRUE AS is_active
FROM (
    SELECT * REPLACE (
        trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
        lower(trim(email, ' ')) AS email, trim(phone, ' ') AS phone, trim(city, ' ') AS city,
        upper(trim(state, ' ')) AS state, trim(zip_code, ' ') AS zip_code,
        upper(trim(segment, ' ')) AS segment)
    FROM bronze_customers
    WHERE customer_id NOTNULL AND email NOTNULL)
