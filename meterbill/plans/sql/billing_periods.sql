WITH d AS (SELECT DISTINCT CAST(usage_start AS DATE) AS run_date FROM usage_records)
SELECT run_date,
       CAST(make_date(year(run_date - INTERVAL 1 MONTH), month(run_date - INTERVAL 1 MONTH), 26) AS TIMESTAMP) AS period_start,
       CAST(make_date(year(run_date), month(run_date), 26) AS TIMESTAMP) AS period_end,
       strftime(run_date, '%B') AS month_label,
       strftime(run_date, '%B') || '-' || strftime(run_date, '%Y') AS bundle_suffix,
       strftime(run_date, '%Y-%m-%d') AS iso_date
FROM d
