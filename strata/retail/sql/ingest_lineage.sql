-- uses: bronze_inventory
SELECT * FROM bronze_inventory
