-- uses: bronze_inventory
SELECT *,
       NOT (coalesce(snapshot_id IS NOT NULL, false)
            AND coalesce(product_id IS NOT NULL, false)
            AND coalesce(quantity_on_hand IS NULL OR quantity_on_hand >= 0, false)) AS is_quarantined
FROM bronze_inventory
