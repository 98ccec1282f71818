-- uses: silver_customers
SELECT * FROM silver_customers WHERE __END_AT IS NULL
