-- The rule texts joined with AND and no parentheses, under three-valued logic.
SELECT order_item_id, order_id, product_id, sku, quantity, unit_price, file_name,
       NOT (order_item_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL
            AND quantity IS NULL OR quantity > 0) AS is_quarantined
FROM order_lines
