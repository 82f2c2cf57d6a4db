-- Features per store and SKU listing, without each series' first 7 rows.
WITH totals AS (
  SELECT store_id, sku_id, date, CAST(sum(units_sold) AS DOUBLE) AS total_units,
         CAST(max(promo_flag) AS INTEGER) AS any_promo
  FROM sku_day_units
  WHERE units_sold IS NOT NULL AND NOT isnan(units_sold) AND units_sold >= 0
  GROUP BY store_id, sku_id, date
), windows AS (
  SELECT store_id, sku_id, date, total_units, any_promo,
         CAST(dayofweek(date) + 1 AS INTEGER) AS dow,
         CAST(month(date) AS INTEGER) AS month,
         lag(total_units, 1) OVER (PARTITION BY store_id, sku_id ORDER BY date) AS lag_1,
         lag(total_units, 7) OVER (PARTITION BY store_id, sku_id ORDER BY date) AS lag_7,
         avg(total_units) OVER (PARTITION BY store_id, sku_id ORDER BY date
                                ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS roll_mean_7,
         avg(total_units) OVER (PARTITION BY store_id, sku_id ORDER BY date
                                ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS roll_mean_28
  FROM totals
)
SELECT * FROM windows WHERE lag_7 IS NOT NULL
