WITH u AS (
  SELECT DISTINCT ON (usage_id) usage_id, resource_id, lower(rtrim(meter_id)) AS meter_id, usage_start, usage_end, quantity
  FROM usage_records
),
v AS (SELECT * FROM u WHERE resource_id IS NOT NULL AND meter_id IS NOT NULL AND usage_end > usage_start),
r AS (
  SELECT *, max(usage_end) OVER (PARTITION BY resource_id, meter_id ORDER BY usage_start, usage_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM v
),
f AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR usage_start > reach THEN 1 ELSE 0 END)
            OVER (PARTITION BY resource_id, meter_id ORDER BY usage_start, usage_id ROWS UNBOUNDED PRECEDING) AS run
  FROM r
)
SELECT resource_id, meter_id, min(usage_start) AS run_start, max(usage_end) AS run_end, count(*) AS records,
       CAST(sum(quantity) AS DECIMAL(30,10)) AS quantity_sum
FROM f GROUP BY resource_id, meter_id, run
