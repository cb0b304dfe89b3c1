WITH RECURSIVE held AS (
    SELECT DISTINCT customer_id, min(customer_id) OVER (PARTITION BY email) AS least_holder
    FROM typed_customers WHERE customer_id != '' AND email LIKE '%@%'
), links (one, other) AS (
    SELECT customer_id, least_holder FROM held UNION SELECT least_holder, customer_id FROM held
), reached (origin, customer_id) AS (
    SELECT one, one FROM links GROUP BY one HAVING one = min(other)
    UNION SELECT origin, other FROM reached JOIN links ON customer_id = one WHERE other > origin
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (
    SELECT customer_id, coalesce(min(origin), customer_id) AS cluster_id
    FROM typed_customers LEFT JOIN reached USING (customer_id) WHERE customer_id != '' GROUP BY customer_id
)
