-- uses: flagged_inventory
SELECT snapshot_id,
       CASE WHEN regexp_matches(snapshot_date, '^\s*(\d{4})-(\d{2})-(\d{2})(?:[T ].*)?\s*$')
            THEN CAST(try_strptime(regexp_extract(snapshot_date, '(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d') AS DATE)
       END AS snapshot_date,
       product_id, sku, warehouse_id, quantity_on_hand, quantity_reserved, quantity_available
FROM flagged_inventory
WHERE NOT is_quarantined
