WITH periods AS (
  SELECT make_timestamp(CAST((k - 1) // 12 AS BIGINT), CAST((k - 1) % 12 + 1 AS BIGINT), 26, 0, 0, 0) AS period_start,
         make_timestamp(CAST(k // 12 AS BIGINT), CAST(k % 12 + 1 AS BIGINT), 26, 0, 0, 0) AS period_end
  FROM range(2023 * 12 + 6, 2024 * 12 + 12) AS t(k)
),
eligible AS (
  SELECT lower(rtrim(subscription_id)) AS sid FROM subscriptions
  WHERE display_name IS NOT NULL AND is_system IS NOT NULL AND is_system <> 1
    AND NOT regexp_matches(lower(display_name), 'evaluation|test|preview|tsttenant|2delete|guest|disabled')
    AND lower(rtrim(subscription_id)) NOT IN ('0c7e5b2d-91a4-4f3e-8d27-6b1a9e4c0f58', 'a94d1f60-2e8b-47c5-b3f9-1d6c8e0a7b22')
    AND lower(rtrim(subscription_id)) IN (SELECT lower(rtrim(subscription_id)) FROM subscription_accounts)
),
prices AS (
  SELECT 'gen1' AS book, lower(rtrim(meter_name)) AS mk, lower(rtrim(sku)) AS sk, unit_price FROM prices_gen1
  UNION ALL SELECT 'gen2', lower(rtrim(meter_name)), lower(rtrim(sku)), unit_price FROM prices_gen2
),
rows AS (
  SELECT p.period_start, u.quantity, lower(rtrim(u.meter_name)) AS mk, lower(rtrim(u.sku)) AS sk,
         CASE WHEN lower(rtrim(u.location)) = 'stack-central' THEN 'gen1'
              WHEN lower(rtrim(u.location)) IN ('stack-east', 'stack-north') THEN 'gen2' END AS book
  FROM usage_records u JOIN periods p ON u.usage_start >= p.period_start AND u.usage_end <= p.period_end
  WHERE lower(rtrim(u.subscription_id)) IN (SELECT sid FROM eligible)
    AND u.meter_id IS NOT NULL AND lower(rtrim(u.meter_id)) NOT IN ('9b3e6f10-4c2a-4d8e-b1f7-2a5c9e0d3b61', 'e2d47a95-8f1b-4c36-9a0e-7d5b3c1f8e24', '41c8b2e7-6a9d-4f05-8e3b-0c7f2d9a5b18', '7f05d3c9-2b8e-4a71-bd46-e9a1c0f7b352')
),
sums AS (
  SELECT r.period_start,
         sum(CASE WHEN r.book = 'gen1' THEN r.quantity * p.unit_price END) AS g1,
         sum(CASE WHEN r.book = 'gen2' THEN r.quantity * p.unit_price END) AS g2
  FROM rows r JOIN prices p ON p.book = r.book AND p.mk = r.mk AND p.sk = r.sk
  GROUP BY 1
)
SELECT periods.period_start,
       CAST(coalesce(g1, 0) AS DECIMAL(38,16)) AS gen1_total,
       CAST(coalesce(g2, 0) AS DECIMAL(38,16)) AS gen2_total,
       CAST(coalesce(g1, 0) + coalesce(g2, 0) AS DECIMAL(38,16)) AS provider_total
FROM periods LEFT JOIN sums ON sums.period_start = periods.period_start
