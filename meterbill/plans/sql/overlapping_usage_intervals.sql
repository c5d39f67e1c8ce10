WITH u AS (
  SELECT DISTINCT ON (usage_id) usage_id, lower(rtrim(subscription_id)) AS s, lower(rtrim(meter_id)) AS m,
         lower(rtrim(sku)) AS k, resource_id AS r, usage_start, usage_end
  FROM usage_records
),
v AS (SELECT * FROM u WHERE s IS NOT NULL AND m IS NOT NULL AND k IS NOT NULL AND r IS NOT NULL AND usage_end > usage_start)
SELECT a.usage_id AS usage_id_a, b.usage_id AS usage_id_b,
       CAST(date_diff('second', greatest(a.usage_start, b.usage_start), least(a.usage_end, b.usage_end)) AS BIGINT) AS overlap_seconds
FROM v a JOIN v b ON a.s = b.s AND a.m = b.m AND a.k = b.k AND a.r = b.r AND a.usage_id < b.usage_id
WHERE least(a.usage_end, b.usage_end) > greatest(a.usage_start, b.usage_start)
