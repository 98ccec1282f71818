-- uses: gold_customer_360
SELECT CAST(row_number() OVER (ORDER BY lifetime_value_zar DESC, customer_id) AS INTEGER) AS rank,
       customer_id, lifetime_value_zar, order_count
FROM gold_customer_360
WHERE lifetime_value_zar IS NOT NULL
ORDER BY lifetime_value_zar DESC, customer_id
LIMIT 10
