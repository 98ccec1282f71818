SELECT snapshot_id, snapshot_date, product_id, sku, warehouse_id,
       quantity_on_hand, quantity_reserved, quantity_available,
       file_name AS _source_file, landed_at AS _landed_at, now() AS _ingested_at
FROM stock_snapshots
