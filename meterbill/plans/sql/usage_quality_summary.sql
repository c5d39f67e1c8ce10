WITH u AS (
  SELECT *, lower(rtrim(location)) AS loc,
         lower(rtrim(subscription_id)) IN (SELECT lower(rtrim(subscription_id)) FROM subscriptions WHERE subscription_id IS NOT NULL) AS known_sub,
         lower(rtrim(meter_id)) IN (SELECT lower(rtrim(meter_id)) FROM meters WHERE meter_id IS NOT NULL) AS known_meter
  FROM usage_records
),
c AS (
  SELECT count(*) FILTER (WHERE meter_id IS NULL) AS null_meter_id,
         count(*) FILTER (WHERE sku IS NULL) AS null_sku,
         count(*) FILTER (WHERE resource_id IS NULL) AS null_resource_id,
         count(*) FILTER (WHERE location IS NULL) AS null_location,
         count(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
         count(*) FILTER (WHERE quantity < 0) AS negative_quantity,
         count(*) FILTER (WHERE quantity = 0) AS zero_quantity,
         count(*) FILTER (WHERE usage_end = usage_start) AS zero_length,
         count(*) FILTER (WHERE usage_end < usage_start) AS end_before_start,
         count(*) FILTER (WHERE loc IS NOT NULL AND loc NOT IN ('stack-central', 'stack-east', 'stack-north', 'stack-edge', 'lab-west')) AS unknown_location,
         count(*) - count(DISTINCT usage_id) AS repeated_copies,
         count(*) FILTER (WHERE NOT known_sub) AS unknown_subscription,
         count(*) FILTER (WHERE meter_id IS NOT NULL AND NOT known_meter) AS unknown_meter,
         count(*) FILTER (WHERE reported_at > usage_end + INTERVAL 24 HOUR) AS late_arrival
  FROM u
)
UNPIVOT c ON COLUMNS(*) INTO NAME check_name VALUE row_count
