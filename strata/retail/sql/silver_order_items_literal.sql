-- uses: silver_order_items_all
SELECT order_item_id, order_id, product_id, sku, quantity, unit_price
FROM silver_order_items_all
WHERE abs(quantity * unit_price) < 0.01
