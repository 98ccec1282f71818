SELECT currency,
       CASE currency WHEN 'ZAR' THEN 1.0 WHEN 'USD' THEN 17.50 WHEN 'EUR' THEN 19.20
                     WHEN 'AUD' THEN 11.80 ELSE 1.0 END::DOUBLE AS exchange_rate
FROM (SELECT DISTINCT currency FROM order_headers) c
