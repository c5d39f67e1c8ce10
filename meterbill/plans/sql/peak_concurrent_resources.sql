-- Counts the running resources anew at every moment at which one starts or a month begins.
WITH running AS (
    SELECT DISTINCT lower(rtrim(location)) AS location, lower(rtrim(meter_id)) AS meter_id,
           lower(rtrim(resource_id)) AS resource_id, usage_start, usage_end
    FROM usage_records
    WHERE usage_start < usage_end AND location IS NOT NULL AND meter_id IS NOT NULL AND resource_id IS NOT NULL
), moments AS (
    SELECT DISTINCT location, meter_id, unnest([usage_start] || range(
        date_trunc('month', usage_start) + INTERVAL 1 MONTH, usage_end, INTERVAL 1 MONTH)) AS moment
    FROM running
), counts AS (
    SELECT m.location, m.meter_id, m.moment, count(DISTINCT r.resource_id) AS n
    FROM moments m JOIN running r
      ON r.location = m.location AND r.meter_id = m.meter_id AND r.usage_start <= m.moment AND m.moment < r.usage_end
    GROUP BY ALL
)
SELECT location, meter_id, date_trunc('month', moment)::DATE AS month, max(n) AS peak_resources, arg_min(moment, (-n, moment)) AS peak_at
FROM counts
GROUP BY ALL
