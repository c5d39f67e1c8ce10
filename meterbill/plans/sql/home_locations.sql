WITH ranked AS (
  SELECT lower(rtrim(subscription_id)) AS subscription_id,
         lower(rtrim(location)) AS home_location,
         row_number() OVER (PARTITION BY lower(rtrim(subscription_id))
                            ORDER BY usage_start, usage_id) AS rn
  FROM usage_records
)
SELECT subscription_id, home_location,
       CASE WHEN home_location IN ('stack-east', 'stack-north') THEN 'gen2' ELSE 'gen1' END AS price_book
FROM ranked
WHERE rn = 1
