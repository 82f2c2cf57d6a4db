-- Every listed store and SKU pair seen in the raw units, on every day of 2022 to 2025.
WITH pairs AS (SELECT DISTINCT store_id, sku_id FROM sku_day_units)
SELECT CAST(d.date AS DATE) AS date, p.store_id, p.sku_id,
       CAST(s.traffic_factor * k.popularity AS DOUBLE) AS base
FROM pairs p
JOIN store_master s ON s.store_id = p.store_id
JOIN sku_master k ON k.sku_id = p.sku_id
CROSS JOIN (SELECT unnest(generate_series(DATE '2022-01-01', DATE '2025-12-31', INTERVAL 1 DAY))
            AS date) d
