-- uses: silver_orders
SELECT sales_channel, currency, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share
FROM silver_orders
WHERE __END_AT IS NULL
GROUP BY ALL
