-- uses: dim_customers, dim_products, fact_orders, fact_inventory, fact_clickstream
SELECT 'fact_orders' AS fact_table, 'customer_id' AS fact_column, 'dim_customers' AS target_table, count(*) AS fact_rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)) AS matched_rows,
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT customer_id) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)) AS orphan_keys
FROM fact_orders
UNION ALL
SELECT 'fact_orders' AS fact_table, 'product_id' AS fact_column, 'dim_products' AS target_table, count(*) AS fact_rows,
       count(*) FILTER (WHERE product_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE product_id IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL)) AS matched_rows,
       count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT product_id) FILTER (WHERE product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL)) AS orphan_keys
FROM fact_orders
UNION ALL
SELECT 'fact_inventory' AS fact_table, 'product_id' AS fact_column, 'dim_products' AS target_table, count(*) AS fact_rows,
       count(*) FILTER (WHERE product_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE product_id IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL)) AS matched_rows,
       count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT product_id) FILTER (WHERE product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL)) AS orphan_keys
FROM fact_inventory
UNION ALL
SELECT 'fact_clickstream' AS fact_table, 'customer_id' AS fact_column, 'dim_customers' AS target_table, count(*) AS fact_rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)) AS matched_rows,
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT customer_id) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)) AS orphan_keys
FROM fact_clickstream
UNION ALL
SELECT 'fact_clickstream' AS fact_table, 'product_id' AS fact_column, 'dim_products' AS target_table, count(*) AS fact_rows,
       count(*) FILTER (WHERE product_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE product_id IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL)) AS matched_rows,
       count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT product_id) FILTER (WHERE product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL)) AS orphan_keys
FROM fact_clickstream
UNION ALL
SELECT 'fact_clickstream' AS fact_table, 'order_id' AS fact_column, 'fact_orders' AS target_table, count(*) AS fact_rows,
       count(*) FILTER (WHERE order_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE order_id IN (SELECT order_id FROM fact_orders WHERE order_id IS NOT NULL)) AS matched_rows,
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM fact_orders WHERE order_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT order_id) FILTER (WHERE order_id NOT IN (SELECT order_id FROM fact_orders WHERE order_id IS NOT NULL)) AS orphan_keys
FROM fact_clickstream
