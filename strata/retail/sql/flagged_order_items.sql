-- uses: bronze_order_items
SELECT *,
       NOT (coalesce(order_item_id IS NOT NULL, false)
            AND coalesce(order_id IS NOT NULL, false)
            AND coalesce(product_id IS NOT NULL, false)
            AND coalesce(quantity IS NULL OR quantity > 0, false)) AS is_quarantined
FROM bronze_order_items
