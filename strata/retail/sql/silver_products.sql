-- uses: flagged_products
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY product_id
           ORDER BY _landed_at DESC, _source_file DESC, sku DESC NULLS LAST, name DESC NULLS LAST,
                    category DESC NULLS LAST, weight_kg DESC NULLS LAST, price_usd DESC NULLS LAST) AS k
  FROM flagged_products
  WHERE NOT is_quarantined
)
SELECT product_id, sku, name, category, weight_kg, price_usd FROM ranked WHERE k = 1
