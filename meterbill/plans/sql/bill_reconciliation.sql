WITH billable AS (
  SELECT lower(rtrim(subscription_id)) AS sid, display_name
  FROM subscriptions
  WHERE display_name IS NOT NULL
    AND is_system IS NOT NULL AND is_system <> 1
    AND NOT regexp_matches(lower(display_name), 'evaluation|test|preview|tsttenant|2delete|guest')
    AND lower(rtrim(subscription_id)) NOT IN ('0c7e5b2d-91a4-4f3e-8d27-6b1a9e4c0f58', 'a94d1f60-2e8b-47c5-b3f9-1d6c8e0a7b22')
),
first_rows AS (
  SELECT lower(rtrim(subscription_id)) AS sid, lower(rtrim(location)) AS loc,
         row_number() OVER (PARTITION BY lower(rtrim(subscription_id)) ORDER BY usage_start, usage_id) AS rn
  FROM usage_records
),
books AS (
  SELECT sid, CASE WHEN loc IN ('stack-east', 'stack-north') THEN 'gen2' ELSE 'gen1' END AS book
  FROM first_rows WHERE rn = 1
),
prices AS (
  SELECT 'gen1' AS book, lower(rtrim(meter_name)) AS mk, lower(rtrim(sku)) AS sk, category, unit_price FROM prices_gen1
  UNION ALL
  SELECT 'gen2', lower(rtrim(meter_name)), lower(rtrim(sku)), category, unit_price FROM prices_gen2
),
joined AS (
  SELECT u.usage_id, lower(rtrim(u.subscription_id)) AS subscription_id, a.account_code,
         lower(rtrim(u.meter_id)) AS meter_id, rtrim(m.meter_name) AS meter_name, rtrim(i.meter_desc) AS meter_desc,
         p.category, u.sku, u.resource_id, u.usage_start, u.usage_end, u.quantity, p.unit_price,
         u.location AS usage_location, u.reported_at,
         CASE lower(rtrim(p.category))
           WHEN 'compute' THEN d.f_compute WHEN 'storage' THEN d.f_storage
           WHEN 'webapp' THEN d.f_webapp WHEN 'eventhubs' THEN d.f_eventhubs
           WHEN 'database' THEN d.f_database WHEN 'ip address' THEN d.f_ip_address
         END AS factor,
         b.book, s.display_name
  FROM usage_records u
  JOIN billable s ON s.sid = lower(rtrim(u.subscription_id))
  JOIN books b ON b.sid = lower(rtrim(u.subscription_id))
  JOIN prices p ON p.book = b.book AND p.mk = lower(rtrim(u.meter_name)) AND p.sk = lower(rtrim(u.sku))
  JOIN subscription_accounts a ON lower(rtrim(a.subscription_id)) = lower(rtrim(u.subscription_id))
  JOIN meters m ON lower(rtrim(m.meter_id)) = lower(rtrim(u.meter_id))
  JOIN meter_info i ON lower(rtrim(i.meter_name)) = lower(rtrim(m.meter_name))
  JOIN discounts d ON lower(rtrim(d.account_code)) = lower(rtrim(a.account_code))
  WHERE u.meter_id IS NOT NULL
    AND lower(rtrim(u.meter_id)) NOT IN ('9b3e6f10-4c2a-4d8e-b1f7-2a5c9e0d3b61', 'e2d47a95-8f1b-4c36-9a0e-7d5b3c1f8e24', '41c8b2e7-6a9d-4f05-8e3b-0c7f2d9a5b18', '7f05d3c9-2b8e-4a71-bd46-e9a1c0f7b352')
    AND u.usage_start >= TIMESTAMP '2024-02-26 00:00:00'
    AND u.usage_end <= TIMESTAMP '2024-03-26 00:00:00'
    
),
lines AS (
  SELECT usage_id, subscription_id, account_code, meter_id, meter_name, meter_desc, category, sku,
         resource_id, usage_start, usage_end, quantity,
         CAST(round(unit_price, 4) AS DECIMAL(9,4)) AS list_price,
         CAST(quantity * unit_price AS DECIMAL(32,16)) AS base_cost,
         CAST(CAST((1 - factor) * 100 AS DECIMAL(12,2)) AS VARCHAR) || ' %' AS discount_label,
         CAST(quantity * unit_price * factor AS DECIMAL(38,20)) AS final_cost,
         book AS price_book, usage_location, reported_at, display_name, unit_price, factor
  FROM joined
),
eligible AS (
  SELECT lower(rtrim(subscription_id)) AS sid FROM subscriptions
  WHERE display_name IS NOT NULL AND is_system IS NOT NULL AND is_system <> 1
    AND NOT regexp_matches(lower(display_name), 'evaluation|test|preview|tsttenant|2delete|guest|disabled')
    AND lower(rtrim(subscription_id)) NOT IN ('0c7e5b2d-91a4-4f3e-8d27-6b1a9e4c0f58', 'a94d1f60-2e8b-47c5-b3f9-1d6c8e0a7b22')
    AND lower(rtrim(subscription_id)) IN (SELECT lower(rtrim(subscription_id)) FROM subscription_accounts)
),
rows AS (
  SELECT u.quantity, lower(rtrim(u.meter_name)) AS mk, lower(rtrim(u.sku)) AS sk,
         CASE WHEN lower(rtrim(u.location)) = 'stack-central' THEN 'gen1'
              WHEN lower(rtrim(u.location)) IN ('stack-east', 'stack-north') THEN 'gen2' END AS book
  FROM usage_records u
  WHERE lower(rtrim(u.subscription_id)) IN (SELECT sid FROM eligible)
    AND u.meter_id IS NOT NULL AND lower(rtrim(u.meter_id)) NOT IN ('9b3e6f10-4c2a-4d8e-b1f7-2a5c9e0d3b61', 'e2d47a95-8f1b-4c36-9a0e-7d5b3c1f8e24', '41c8b2e7-6a9d-4f05-8e3b-0c7f2d9a5b18', '7f05d3c9-2b8e-4a71-bd46-e9a1c0f7b352')
    AND u.usage_start >= TIMESTAMP '2024-02-26 00:00:00' AND u.usage_end <= TIMESTAMP '2024-03-26 00:00:00'
),
prov AS (
  SELECT r.book, sum(r.quantity * p.unit_price) AS t FROM rows r JOIN prices p
    ON p.book = r.book AND p.mk = r.mk AND p.sk = r.sk GROUP BY r.book
),
bills AS (
  SELECT price_book AS book, sum(base_cost) AS b, sum(final_cost) AS f FROM lines GROUP BY 1
),
bk AS (SELECT 'gen1' AS book UNION ALL SELECT 'gen2')
SELECT bk.book AS price_book,
       CAST(coalesce(prov.t, 0) AS DECIMAL(38,16)) AS provider_base,
       CAST(coalesce(bills.b, 0) AS DECIMAL(38,16)) AS bills_base,
       CAST(coalesce(bills.f, 0) AS DECIMAL(38,20)) AS bills_final,
       CAST(coalesce(prov.t, 0) - coalesce(bills.b, 0) AS DECIMAL(38,16)) AS gap
FROM bk LEFT JOIN prov ON prov.book = bk.book LEFT JOIN bills ON bills.book = bk.book
