-- uses: bronze_orders
SELECT *,
       NOT (coalesce(order_id IS NOT NULL, false)
            AND coalesce(customer_id IS NOT NULL, false)) AS is_quarantined
FROM bronze_orders
