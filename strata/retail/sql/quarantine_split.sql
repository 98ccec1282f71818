-- uses: flagged_order_items
SELECT order_item_id, order_id, product_id, sku, quantity, unit_price, _source_file, is_quarantined,
       CASE WHEN is_quarantined THEN 'quarantined' ELSE 'valid' END AS route
FROM flagged_order_items
