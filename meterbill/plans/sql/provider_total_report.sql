WITH eligible AS (
  SELECT lower(rtrim(subscription_id)) AS sid
  FROM subscriptions
  WHERE display_name IS NOT NULL
    AND is_system IS NOT NULL AND is_system <> 1
    AND NOT regexp_matches(lower(display_name), 'evaluation|test|preview|tsttenant|2delete|guest|disabled')
    AND lower(rtrim(subscription_id)) NOT IN ('0c7e5b2d-91a4-4f3e-8d27-6b1a9e4c0f58',
                                              'a94d1f60-2e8b-47c5-b3f9-1d6c8e0a7b22')
    AND lower(rtrim(subscription_id)) IN (SELECT lower(rtrim(subscription_id)) FROM subscription_accounts)
),
rows AS (
  SELECT u.quantity, lower(rtrim(u.meter_name)) AS mk, lower(rtrim(u.sku)) AS sk,
         CASE WHEN lower(rtrim(u.location)) = 'stack-central' THEN 'gen1'
              WHEN lower(rtrim(u.location)) IN ('stack-east', 'stack-north') THEN 'gen2' END AS book
  FROM usage_records u
  WHERE lower(rtrim(u.subscription_id)) IN (SELECT sid FROM eligible)
    AND u.meter_id IS NOT NULL
    AND lower(rtrim(u.meter_id)) NOT IN ('9b3e6f10-4c2a-4d8e-b1f7-2a5c9e0d3b61',
        'e2d47a95-8f1b-4c36-9a0e-7d5b3c1f8e24', '41c8b2e7-6a9d-4f05-8e3b-0c7f2d9a5b18',
        '7f05d3c9-2b8e-4a71-bd46-e9a1c0f7b352')
    AND u.usage_start >= TIMESTAMP '2024-02-26 00:00:00'
    AND u.usage_end <= TIMESTAMP '2024-03-26 00:00:00'
),
g1 AS (
  SELECT sum(r.quantity * p.unit_price) AS t FROM rows r
  JOIN prices_gen1 p ON lower(rtrim(p.meter_name)) = r.mk AND lower(rtrim(p.sku)) = r.sk
  WHERE r.book = 'gen1'
),
g2 AS (
  SELECT sum(r.quantity * p.unit_price) AS t FROM rows r
  JOIN prices_gen2 p ON lower(rtrim(p.meter_name)) = r.mk AND lower(rtrim(p.sku)) = r.sk
  WHERE r.book = 'gen2'
),
tot AS (
  SELECT CAST(coalesce(g1.t, 0) AS DECIMAL(38,16)) AS gen1_total,
         CAST(coalesce(g2.t, 0) AS DECIMAL(38,16)) AS gen2_total
  FROM g1, g2
)
SELECT gen1_total, gen2_total,
       CAST(gen1_total + gen2_total AS DECIMAL(38,16)) AS provider_total,
       'Cloud total usage cost for March: '
         || format('{:,.2f}', CAST(round(round(gen1_total + gen2_total, 4), 2) AS DOUBLE)) || ' Rub' AS summary_line
FROM tot
