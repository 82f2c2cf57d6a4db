-- Raw unit rows that cleaning keeps: present, a number and not negative.
SELECT date, store_id, sku_id, units_sold, promo_flag, loaded_at
FROM sku_day_units
WHERE units_sold IS NOT NULL AND NOT isnan(units_sold) AND units_sold >= 0
