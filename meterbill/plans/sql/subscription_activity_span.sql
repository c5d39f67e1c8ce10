WITH u AS (SELECT DISTINCT ON (usage_id) * FROM usage_records)
SELECT lower(rtrim(subscription_id)) AS subscription_id, min(usage_start) AS first_start, max(usage_end) AS last_end,
       count(*) AS records, count(DISTINCT CAST(usage_start AS DATE)) AS active_days,
       lower(rtrim(subscription_id)) IN (SELECT lower(rtrim(subscription_id)) FROM subscriptions) AS known
FROM u GROUP BY 1
