-- Per store: promotion and plain days, and the mean same-weekday ratio of their average units.
WITH totals AS (
  SELECT store_id, date, sum(units_sold) AS total_units, max(promo_flag) AS any_promo
  FROM sku_day_units
  WHERE units_sold IS NOT NULL AND NOT isnan(units_sold) AND units_sold >= 0
  GROUP BY store_id, date
), by_day AS (
  SELECT store_id, dayofweek(date) AS dow,
         avg(CASE WHEN any_promo = 1 THEN total_units END) AS promo_avg,
         avg(CASE WHEN any_promo = 0 THEN total_units END) AS plain_avg,
         count(*) FILTER (WHERE any_promo = 1) AS promo_days,
         count(*) FILTER (WHERE any_promo = 0) AS plain_days
  FROM totals GROUP BY store_id, dayofweek(date)
)
SELECT store_id, CAST(sum(promo_days) AS BIGINT) AS promo_days,
       CAST(sum(plain_days) AS BIGINT) AS plain_days,
       avg(CASE WHEN plain_avg = 0 THEN NULL ELSE promo_avg / plain_avg END) AS promo_lift
FROM by_day GROUP BY store_id
