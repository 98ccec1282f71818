-- uses: silver_customers
SELECT customer_id, email, first_name, last_name, loyalty_tier, country
FROM silver_customers WHERE __END_AT IS NULL
