WITH u AS (SELECT DISTINCT ON (usage_id) * FROM usage_records)
SELECT lower(rtrim(subscription_id)) AS subscription_id, lower(rtrim(meter_id)) AS meter_id,
       CAST(usage_start AS DATE) AS usage_date, count(*) AS records,
       CAST(sum(quantity) AS DECIMAL(30,10)) AS quantity_sum, count(DISTINCT resource_id) AS resources
FROM u GROUP BY 1, 2, 3
