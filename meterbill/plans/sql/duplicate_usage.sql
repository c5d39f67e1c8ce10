WITH versions AS (
  SELECT usage_id, count(*) AS n, min(reported_at) AS f, max(reported_at) AS l
  FROM usage_records
  GROUP BY usage_id, subscription_id, meter_id, meter_name, sku, resource_id, location,
           usage_start, usage_end, quantity, reported_at
)
SELECT usage_id, CAST(sum(n) AS BIGINT) AS copies, min(f) AS first_reported, max(l) AS last_reported,
       count(*) AS distinct_versions
FROM versions
GROUP BY usage_id
HAVING sum(n) > 1
