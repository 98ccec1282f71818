-- uses: silver_customers, orders_enriched
SELECT c.customer_id, c.first_name, c.last_name, c.loyalty_tier, c.country,
       s.lifetime_value_zar, s.order_count, s.last_order_date,
       CAST(date_diff('day', CAST(s.last_order_date AT TIME ZONE 'UTC' AS DATE), DATE '2026-11-01') AS INTEGER)
         AS days_since_last_order
FROM (SELECT * FROM silver_customers WHERE __END_AT IS NULL) c
LEFT JOIN (
  SELECT customer_id, sum(total_zar) AS lifetime_value_zar, count(order_id) AS order_count,
         max("timestamp") AS last_order_date
  FROM orders_enriched GROUP BY customer_id
) s ON s.customer_id = c.customer_id
