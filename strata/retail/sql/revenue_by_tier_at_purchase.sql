-- uses: orders_enriched, silver_customers
SELECT c.loyalty_tier, c.country, count(DISTINCT o.customer_id) AS customers, count(DISTINCT o.order_id) AS orders,
       sum(o.total_zar) AS revenue_zar
FROM orders_enriched o
LEFT JOIN silver_customers c
  ON c.customer_id = o.customer_id AND c.__START_AT * 1000 <= epoch_us(o."timestamp")
     AND (c.__END_AT IS NULL OR c.__END_AT * 1000 > epoch_us(o."timestamp"))
GROUP BY ALL
