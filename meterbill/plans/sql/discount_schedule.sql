WITH pairs AS (
  SELECT account_code, 'Compute' AS category, f_compute AS factor FROM discounts
  UNION ALL SELECT account_code, 'Storage', f_storage FROM discounts
  UNION ALL SELECT account_code, 'WebApp', f_webapp FROM discounts
  UNION ALL SELECT account_code, 'EventHubs', f_eventhubs FROM discounts
  UNION ALL SELECT account_code, 'Database', f_database FROM discounts
  UNION ALL SELECT account_code, 'IP Address', f_ip_address FROM discounts
)
SELECT account_code, category, CAST(factor AS DECIMAL(5,4)) AS factor,
       CAST(CAST((1 - factor) * 100 AS DECIMAL(12,2)) AS VARCHAR) || ' %' AS discount_label
FROM pairs
