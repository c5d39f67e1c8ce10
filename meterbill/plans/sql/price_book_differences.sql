WITH g1 AS (SELECT lower(rtrim(meter_name)) AS mk, lower(rtrim(sku)) AS sk, unit_price, category FROM prices_gen1),
g2 AS (SELECT lower(rtrim(meter_name)) AS mk, lower(rtrim(sku)) AS sk, unit_price, category FROM prices_gen2)
SELECT coalesce(g1.mk, g2.mk) AS meter_name, coalesce(g1.sk, g2.sk) AS sku,
       g1.unit_price AS gen1_price, g2.unit_price AS gen2_price, g1.category AS gen1_category, g2.category AS gen2_category,
       CASE WHEN g1.mk IS NOT NULL AND g2.mk IS NOT NULL AND g1.unit_price = g2.unit_price THEN 'same'
            WHEN g1.mk IS NOT NULL AND g2.mk IS NOT NULL THEN 'differs'
            WHEN g1.mk IS NOT NULL THEN 'gen1_only' ELSE 'gen2_only' END AS status,
       CASE WHEN g1.mk IS NOT NULL AND g2.mk IS NOT NULL AND g1.unit_price <> 0
            THEN CAST(g2.unit_price AS DOUBLE) / CAST(g1.unit_price AS DOUBLE) END AS ratio
FROM g1 FULL OUTER JOIN g2 ON g1.mk = g2.mk AND g1.sk = g2.sk
