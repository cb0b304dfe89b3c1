SELECT date, strftime(date, '%Y%m%d')::INT AS date_key,
    year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day
FROM (SELECT DISTINCT order_timestamp::DATE AS date FROM valid_orders)
