-- Kept units summed per store and day, with the largest kept promotion flag.
SELECT store_id, date, CAST(sum(units_sold) AS DOUBLE) AS total_units,
       CAST(max(promo_flag) AS INTEGER) AS any_promo
FROM sku_day_units
WHERE units_sold IS NOT NULL AND NOT isnan(units_sold) AND units_sold >= 0
GROUP BY store_id, date
