-- uses: orders_enriched
SELECT customer_id, sum(total_zar) AS lifetime_value_zar, count(order_id) AS order_count,
       max("timestamp") AS last_order_date
FROM orders_enriched
GROUP BY customer_id
