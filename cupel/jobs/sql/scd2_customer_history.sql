SELECT *, valid_to IS NULL AS is_current FROM customer_versions
