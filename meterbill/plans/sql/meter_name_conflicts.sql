SELECT lower(rtrim(u.meter_id)) AS meter_id, lower(rtrim(u.meter_name)) AS reported_name,
       rtrim(m.meter_name) AS catalog_name, count(*) AS row_count
FROM usage_records u JOIN meters m ON lower(rtrim(m.meter_id)) = lower(rtrim(u.meter_id))
WHERE lower(rtrim(u.meter_name)) <> lower(rtrim(m.meter_name))
GROUP BY 1, 2, 3
