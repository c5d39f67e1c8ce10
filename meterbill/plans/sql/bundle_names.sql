WITH b AS (
  SELECT subscription_id FROM subscriptions
  WHERE display_name IS NOT NULL AND is_system IS NOT NULL AND is_system <> 1
    AND NOT regexp_matches(lower(display_name), 'evaluation|test|preview|tsttenant|2delete|guest')
    AND lower(rtrim(subscription_id)) NOT IN ('0c7e5b2d-91a4-4f3e-8d27-6b1a9e4c0f58', 'a94d1f60-2e8b-47c5-b3f9-1d6c8e0a7b22')
),
n AS (
  SELECT b.subscription_id, a.description,
         CASE WHEN a.description IS NULL THEN lower(rtrim(b.subscription_id))
              ELSE replace(replace(replace(replace(a.description, ' ', '_'), '/', '_'), chr(92), '_'), '"', '') END
         || '.March-2024' AS bundle_name
  FROM b LEFT JOIN subscription_accounts a ON lower(rtrim(a.subscription_id)) = lower(rtrim(b.subscription_id))
)
SELECT subscription_id, description, bundle_name, count(*) OVER (PARTITION BY bundle_name) AS collisions FROM n
