-- uses: orders_enriched
SELECT order_item_id, order_id, customer_id, product_id, "timestamp", quantity, unit_price,
       currency, total_zar
FROM orders_enriched
