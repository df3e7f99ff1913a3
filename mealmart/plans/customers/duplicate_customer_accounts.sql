-- Each account's person: the smallest account that a chain of shared contacts leads to.
WITH RECURSIVE contacts AS (
    SELECT customer_id, lower(trim(customer_email, ' ')) AS contact
    FROM dim_customers
    WHERE contains(customer_email, '@')
    UNION
    SELECT customer_id, regexp_extract(
        regexp_replace(regexp_extract(customer_phone, '^[^xX]*'), '\D', '', 'g'), '\d{10}$')
    FROM dim_customers
),
reached (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM dim_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached r
    JOIN contacts a ON a.customer_id = r.other_id
    JOIN contacts b ON b.contact = a.contact
    WHERE a.contact <> '' AND b.customer_id IS NOT NULL
)
SELECT customer_id, min(other_id) AS person_id, count(*) AS account_count FROM reached GROUP BY ALL
