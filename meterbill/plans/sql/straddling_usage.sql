WITH cuts AS (
  SELECT make_timestamp(y, m, 26, 0, 0, 0) AS cutover
  FROM range(1990, 2100) AS ys(y), range(1, 13) AS ms(m)
)
SELECT u.usage_id, lower(rtrim(u.subscription_id)) AS subscription_id, u.usage_start, u.usage_end,
       c.cutover, u.quantity
FROM usage_records u
JOIN cuts c ON u.usage_start < c.cutover AND c.cutover < u.usage_end
