SELECT subscription_id, display_name
FROM subscriptions
WHERE display_name IS NOT NULL
  AND is_system IS NOT NULL AND is_system <> 1
  AND NOT regexp_matches(lower(display_name), 'evaluation|test|preview|tsttenant|2delete|guest')
  AND lower(rtrim(subscription_id)) NOT IN ('0c7e5b2d-91a4-4f3e-8d27-6b1a9e4c0f58',
                                            'a94d1f60-2e8b-47c5-b3f9-1d6c8e0a7b22')
