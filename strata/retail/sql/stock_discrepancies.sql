-- uses: silver_inventory
SELECT warehouse_id, snapshot_date, count(*) AS snapshots,
       count(*) FILTER (WHERE quantity_available <> quantity_on_hand - quantity_reserved) AS discrepant_snapshots,
       CAST(sum(abs(quantity_available - quantity_on_hand + quantity_reserved)) AS BIGINT) AS units_off
FROM (SELECT DISTINCT * FROM silver_inventory)
GROUP BY ALL
HAVING discrepant_snapshots > 0
