WITH states AS (
    SELECT *, (product_name, category, price) AS tracked
    FROM typed_products WHERE product_id != '' AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, updated_at ORDER BY batch_no DESC, row_id DESC) = 1
), openings AS (
    FROM states QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY product_id ORDER BY updated_at)
)
SELECT product_id, updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at) AS valid_to,
    valid_to IS NULL AS is_current, product_name, category, price
FROM openings
