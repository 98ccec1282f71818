SELECT product_id, sku, name, category, weight_kg, price_usd,
       file_name AS _source_file, landed_at AS _landed_at, now() AS _ingested_at
FROM products
