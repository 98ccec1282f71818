-- uses: silver_order_items_all
SELECT order_item_id, order_id, product_id, sku, quantity, unit_price,
       _source_file, _landed_at, _ingested_at
FROM silver_order_items_all
WHERE quantity * unit_price IS NULL
