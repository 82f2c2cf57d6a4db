-- Feature rows that each version of the features table adds or changes.
-- A version holds the rows loaded before its limit, the last one all rows.
WITH limits(version, ends_at) AS (
  VALUES (1, TIMESTAMPTZ '2025-10-01 00:00:00+00'), (2, TIMESTAMPTZ '2025-11-01 00:00:00+00'),
         (3, TIMESTAMPTZ '2025-12-01 00:00:00+00'), (4, NULL)
), totals AS (
  SELECT version, store_id, date, CAST(sum(units_sold) AS DOUBLE) AS total_units,
         CAST(max(promo_flag) AS INTEGER) AS any_promo
  FROM sku_day_units JOIN limits ON ends_at IS NULL OR loaded_at < ends_at
  WHERE units_sold IS NOT NULL AND NOT isnan(units_sold) AND units_sold >= 0
  GROUP BY ALL
), windows AS (
  SELECT version, store_id, date, total_units, any_promo,
         CAST(dayofweek(date) + 1 AS INTEGER) AS dow,
         CAST(month(date) AS INTEGER) AS month,
         lag(total_units, 1) OVER days AS lag_1,
         lag(total_units, 7) OVER days AS lag_7,
         avg(total_units) OVER (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS roll_mean_7,
         avg(total_units) OVER (days ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS roll_mean_28
  FROM totals
  WINDOW days AS (PARTITION BY version, store_id ORDER BY date)
), features AS (
  SELECT * FROM windows WHERE lag_7 IS NOT NULL
)
SELECT new.version, store_id, date, CASE WHEN old.version IS NULL THEN 'insert' ELSE 'update' END AS change,
       new.total_units, new.any_promo, new.dow, new.month, new.lag_1, new.lag_7, new.roll_mean_7, new.roll_mean_28
FROM (SELECT *, version - 1 AS before FROM features WHERE version > 1) AS new
LEFT JOIN (SELECT *, version AS before FROM features) AS old USING (before, store_id, date)
WHERE old.version IS NULL OR new.any_promo <> old.any_promo
   OR abs(new.total_units - old.total_units) > 1e-9 * greatest(abs(new.total_units), abs(old.total_units))
   OR abs(new.lag_1 - old.lag_1) > 1e-9 * greatest(abs(new.lag_1), abs(old.lag_1))
   OR abs(new.lag_7 - old.lag_7) > 1e-9 * greatest(abs(new.lag_7), abs(old.lag_7))
   OR abs(new.roll_mean_7 - old.roll_mean_7) > 1e-9 * greatest(abs(new.roll_mean_7), abs(old.roll_mean_7))
   OR abs(new.roll_mean_28 - old.roll_mean_28) > 1e-9 * greatest(abs(new.roll_mean_28), abs(old.roll_mean_28))
