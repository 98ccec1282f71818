-- uses: silver_inventory
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY product_id, warehouse_id
           ORDER BY snapshot_date DESC NULLS LAST, snapshot_id DESC NULLS LAST, sku DESC NULLS LAST,
                    quantity_on_hand DESC NULLS LAST, quantity_reserved DESC NULLS LAST,
                    quantity_available DESC NULLS LAST) AS k
  FROM silver_inventory
)
SELECT snapshot_id, snapshot_date, product_id, sku, warehouse_id,
       quantity_on_hand, quantity_reserved, quantity_available
FROM ranked WHERE k = 1
