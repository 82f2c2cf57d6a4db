-- The raw units as they read back from CSV: NaN becomes an empty cell, store ids fit 32 bits.
SELECT date, CAST(store_id AS INTEGER) AS store_id, sku_id,
       CASE WHEN isnan(units_sold) THEN NULL ELSE units_sold END AS units_sold,
       promo_flag, loaded_at
FROM sku_day_units
