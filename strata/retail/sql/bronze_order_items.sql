SELECT order_item_id, order_id, product_id, sku, quantity, unit_price,
       file_name AS _source_file, landed_at AS _landed_at, now() AS _ingested_at
FROM order_lines
