-- uses: silver_order_items
SELECT i.order_item_id, i.order_id, i.product_id, i.sku, i.quantity, i.unit_price
FROM silver_order_items i
WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id = i.order_id)
