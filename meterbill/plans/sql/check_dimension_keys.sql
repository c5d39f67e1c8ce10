SELECT * FROM (
  SELECT 'subscriptions' AS table_name, lower(rtrim(subscription_id)) AS key_value, count(*) AS row_count FROM subscriptions WHERE subscription_id IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'subscription_accounts', lower(rtrim(subscription_id)), count(*) FROM subscription_accounts WHERE subscription_id IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'meters', lower(rtrim(meter_id)), count(*) FROM meters WHERE meter_id IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'meter_info', lower(rtrim(meter_name)), count(*) FROM meter_info WHERE meter_name IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'discounts', lower(rtrim(account_code)), count(*) FROM discounts WHERE account_code IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'prices_gen1', lower(rtrim(meter_name)) || '|' || lower(rtrim(sku)), count(*) FROM prices_gen1 WHERE meter_name IS NOT NULL AND sku IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'prices_gen2', lower(rtrim(meter_name)) || '|' || lower(rtrim(sku)), count(*) FROM prices_gen2 WHERE meter_name IS NOT NULL AND sku IS NOT NULL GROUP BY 2
) WHERE row_count > 1
