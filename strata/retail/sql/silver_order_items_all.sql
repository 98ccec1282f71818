-- uses: flagged_order_items
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY order_item_id
           ORDER BY sku DESC, _landed_at DESC, _source_file DESC, order_id DESC NULLS LAST,
                    product_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST) AS k
  FROM flagged_order_items
  WHERE NOT is_quarantined AND order_item_id IS NOT NULL AND sku IS NOT NULL
)
SELECT order_item_id, order_id, product_id, sku, quantity, unit_price,
       _source_file, _landed_at, _ingested_at, is_quarantined
FROM ranked WHERE k = 1
