-- uses: silver_customers
SELECT customer_id, email, first_name, last_name, loyalty_tier, country, is_active, __START_AT
FROM silver_customers
WHERE __START_AT <= 1789430400000 AND (__END_AT IS NULL OR __END_AT > 1789430400000)
