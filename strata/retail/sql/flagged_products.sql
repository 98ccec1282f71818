-- uses: bronze_products
SELECT *,
       NOT (coalesce(product_id IS NOT NULL, false)
            AND coalesce(sku IS NOT NULL, false)) AS is_quarantined
FROM bronze_products
