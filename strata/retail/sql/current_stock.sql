-- uses: latest_inventory_snapshot
SELECT product_id, CAST(sum(quantity_available) AS BIGINT) AS current_stock
FROM latest_inventory_snapshot
GROUP BY product_id
