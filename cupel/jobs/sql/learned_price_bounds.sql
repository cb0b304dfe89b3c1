WITH bounds AS (
    SELECT category, exp(avg(ln(price)) - 3 * stddev_samp(ln(price))) AS lower_bound,
        exp(avg(ln(price)) + 3 * stddev_samp(ln(price))) AS upper_bound
    FROM valid_products WHERE price > 0 GROUP BY category HAVING count(DISTINCT price) > 1
)
SELECT row_id, product_id, category, price, lower_bound, upper_bound
FROM typed_products JOIN bounds USING (category)
WHERE batch_no > 0 AND price >= 0 AND (price < lower_bound OR price > upper_bound)
