WITH periods AS (
  SELECT make_timestamp(CAST((k - 1) // 12 AS BIGINT), CAST((k - 1) % 12 + 1 AS BIGINT), 26, 0, 0, 0) AS period_start,
         make_timestamp(CAST(k // 12 AS BIGINT), CAST(k % 12 + 1 AS BIGINT), 26, 0, 0, 0) AS period_end
  FROM range(2023 * 12 + 6, 2024 * 12 + 12) AS t(k)
),
u AS (SELECT DISTINCT ON (usage_id) * FROM usage_records),
r AS (
  SELECT p.period_start, u.reported_at, p.period_end + INTERVAL 1 DAY AS run_at
  FROM u JOIN periods p ON u.usage_start >= p.period_start AND u.usage_end <= p.period_end
),
agg AS (
  SELECT period_start, count(*) AS n, count(*) FILTER (WHERE reported_at > run_at) AS late,
         max(CASE WHEN reported_at > run_at THEN epoch_us(reported_at) - epoch_us(run_at) END) / 3600000000.0 AS d
  FROM r GROUP BY 1
)
SELECT p.period_start, coalesce(n, 0) AS rows_in_period, coalesce(late, 0) AS late_rows, CAST(d AS DOUBLE) AS max_delay_hours
FROM periods p LEFT JOIN agg ON agg.period_start = p.period_start
