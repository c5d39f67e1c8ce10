SELECT subscription_id,
       CASE WHEN lower(rtrim(subscription_id)) IN ('0c7e5b2d-91a4-4f3e-8d27-6b1a9e4c0f58',
                                                   'a94d1f60-2e8b-47c5-b3f9-1d6c8e0a7b22') THEN 'excluded_id'
            WHEN display_name IS NULL THEN 'no_name'
            WHEN regexp_matches(lower(display_name), 'evaluation|test|preview|tsttenant|2delete|guest') THEN 'excluded_name'
            WHEN is_system = 1 THEN 'system'
            WHEN is_system IS NULL THEN 'no_flag'
       END AS reason,
       CASE WHEN contains(lower(display_name), 'evaluation') THEN 'evaluation'
            WHEN contains(lower(display_name), 'test') THEN 'test'
            WHEN contains(lower(display_name), 'preview') THEN 'preview'
            WHEN contains(lower(display_name), 'tsttenant') THEN 'tsttenant'
            WHEN contains(lower(display_name), '2delete') THEN '2delete'
            WHEN contains(lower(display_name), 'guest') THEN 'guest'
       END AS matched_word
FROM subscriptions
WHERE lower(rtrim(subscription_id)) IN ('0c7e5b2d-91a4-4f3e-8d27-6b1a9e4c0f58', 'a94d1f60-2e8b-47c5-b3f9-1d6c8e0a7b22')
   OR display_name IS NULL
   OR regexp_matches(lower(display_name), 'evaluation|test|preview|tsttenant|2delete|guest')
   OR is_system IS NULL OR is_system = 1
