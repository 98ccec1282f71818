-- uses: silver_order_items, silver_orders
-- Exchange rates into rand by exact code: ZAR 1.0, USD 17.50, EUR 19.20, AUD 11.80, else 1.0.
SELECT i.order_item_id, i.order_id, i.product_id, i.sku, i.quantity, i.unit_price,
       o.customer_id, o."timestamp", o.sales_channel, o.currency,
       CASE o.currency WHEN 'ZAR' THEN 1.0 WHEN 'USD' THEN 17.50 WHEN 'EUR' THEN 19.20
                       WHEN 'AUD' THEN 11.80 ELSE 1.0 END::DOUBLE AS exchange_rate,
       i.quantity * i.unit_price
         * CASE o.currency WHEN 'ZAR' THEN 1.0 WHEN 'USD' THEN 17.50 WHEN 'EUR' THEN 19.20
                           WHEN 'AUD' THEN 11.80 ELSE 1.0 END::DOUBLE AS total_zar
FROM silver_order_items i
JOIN (SELECT * FROM silver_orders WHERE __END_AT IS NULL) o ON o.order_id = i.order_id
