WITH members AS (
    SELECT customer_id, signup_date, strftime(signup_date, '%Y-%m') AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM valid_customers
)
SELECT cohort_month, date_diff('month', signup_date::DATE, order_timestamp::DATE)::INT AS months_since_signup,
    cohort_size, count(DISTINCT customer_id) AS buyer_count, sum(order_total)::DECIMAL(22,2) AS revenue,
    buyer_count / cohort_size AS active_share
FROM members JOIN valid_orders USING (customer_id) WHERE months_since_signup >= 0
GROUP BY cohort_month, months_since_signup, cohort_size
