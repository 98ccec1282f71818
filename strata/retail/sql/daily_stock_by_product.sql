-- uses: silver_inventory
WITH per_warehouse AS (
  SELECT *, row_number() OVER (
           PARTITION BY product_id, warehouse_id, snapshot_date
           ORDER BY snapshot_id DESC NULLS LAST, sku DESC NULLS LAST, quantity_on_hand DESC NULLS LAST,
                    quantity_reserved DESC NULLS LAST, quantity_available DESC NULLS LAST) AS k
  FROM silver_inventory
  WHERE snapshot_date IS NOT NULL
)
SELECT product_id, snapshot_date, count(*) AS warehouses,
       CAST(sum(quantity_available) AS BIGINT) AS total_available
FROM per_warehouse WHERE k = 1
GROUP BY product_id, snapshot_date
