SELECT 'usage_subscription' AS check_name, lower(rtrim(subscription_id)) AS missing_key, count(*) AS referring_rows
FROM usage_records WHERE subscription_id IS NOT NULL
  AND lower(rtrim(subscription_id)) NOT IN (SELECT lower(rtrim(subscription_id)) FROM subscriptions WHERE subscription_id IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'usage_meter', lower(rtrim(meter_id)), count(*) FROM usage_records WHERE meter_id IS NOT NULL
  AND lower(rtrim(meter_id)) NOT IN (SELECT lower(rtrim(meter_id)) FROM meters WHERE meter_id IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'subscription_account', lower(rtrim(subscription_id)), count(*) FROM subscriptions WHERE subscription_id IS NOT NULL
  AND lower(rtrim(subscription_id)) NOT IN (SELECT lower(rtrim(subscription_id)) FROM subscription_accounts WHERE subscription_id IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'account_discount', lower(rtrim(account_code)), count(*) FROM subscription_accounts WHERE account_code IS NOT NULL
  AND lower(rtrim(account_code)) NOT IN (SELECT lower(rtrim(account_code)) FROM discounts WHERE account_code IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'meter_info', lower(rtrim(meter_name)), count(*) FROM meters WHERE meter_name IS NOT NULL
  AND lower(rtrim(meter_name)) NOT IN (SELECT lower(rtrim(meter_name)) FROM meter_info WHERE meter_name IS NOT NULL)
GROUP BY 2
