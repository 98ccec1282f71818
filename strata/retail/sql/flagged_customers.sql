-- uses: bronze_customers
SELECT *,
       NOT (coalesce("after".customer_id IS NOT NULL, false)
            AND coalesce("after".email IS NOT NULL, false)
            AND coalesce("after".loyalty_tier IS NULL
                         OR "after".loyalty_tier IN ('bronze', 'silver', 'gold'), false)) AS is_quarantined
FROM bronze_customers
