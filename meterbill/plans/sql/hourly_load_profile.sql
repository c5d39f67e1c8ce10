WITH u AS (SELECT DISTINCT ON (usage_id) * FROM usage_records)
SELECT lower(rtrim(meter_name)) AS meter_name, CAST(hour(usage_start) AS INTEGER) AS hour_of_day, count(*) AS records,
       CAST(sum(quantity) AS DECIMAL(30,10)) AS quantity_sum,
       CAST(sum(quantity) AS DOUBLE) / count(quantity) AS avg_quantity
FROM u WHERE usage_end = usage_start + INTERVAL 1 HOUR
GROUP BY 1, 2
