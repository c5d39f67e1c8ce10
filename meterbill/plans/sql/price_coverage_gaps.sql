WITH first_rows AS (
  SELECT lower(rtrim(subscription_id)) AS sid, lower(rtrim(location)) AS loc,
         row_number() OVER (PARTITION BY lower(rtrim(subscription_id)) ORDER BY usage_start, usage_id) AS rn
  FROM usage_records
),
books AS (SELECT sid, CASE WHEN loc IN ('stack-east', 'stack-north') THEN 'gen2' ELSE 'gen1' END AS book FROM first_rows WHERE rn = 1),
prices AS (
  SELECT 'gen1' AS book, lower(rtrim(meter_name)) AS mk, lower(rtrim(sku)) AS sk FROM prices_gen1
  UNION ALL SELECT 'gen2', lower(rtrim(meter_name)), lower(rtrim(sku)) FROM prices_gen2
),
u AS (
  SELECT b.book, lower(rtrim(u.meter_name)) AS mk, lower(rtrim(u.sku)) AS sk, u.quantity
  FROM usage_records u JOIN books b ON b.sid = lower(rtrim(u.subscription_id))
  WHERE u.meter_id IS NOT NULL AND lower(rtrim(u.meter_id)) NOT IN ('9b3e6f10-4c2a-4d8e-b1f7-2a5c9e0d3b61', 'e2d47a95-8f1b-4c36-9a0e-7d5b3c1f8e24', '41c8b2e7-6a9d-4f05-8e3b-0c7f2d9a5b18', '7f05d3c9-2b8e-4a71-bd46-e9a1c0f7b352')
)
SELECT book AS price_book, mk AS meter_name, sk AS sku, count(*) AS row_count, CAST(sum(quantity) AS DECIMAL(30,10)) AS quantity_sum
FROM u WHERE NOT EXISTS (SELECT 1 FROM prices p WHERE p.book = u.book AND p.mk = u.mk AND p.sk = u.sk)
GROUP BY 1, 2, 3
