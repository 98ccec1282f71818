-- uses: silver_inventory
SELECT snapshot_id, snapshot_date, product_id, warehouse_id,
       quantity_on_hand AS qty_on_hand, quantity_reserved AS qty_reserved,
       quantity_available AS qty_avail
FROM silver_inventory
