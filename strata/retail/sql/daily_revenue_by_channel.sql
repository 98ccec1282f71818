-- uses: orders_enriched
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS order_date, sales_channel,
       count(DISTINCT order_id) AS orders, count(*) AS lines, sum(total_zar) AS revenue_zar
FROM orders_enriched
GROUP BY 1, 2
