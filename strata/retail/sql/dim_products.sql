-- uses: silver_products
SELECT product_id, sku, name, category, weight_kg, price_usd FROM silver_products
