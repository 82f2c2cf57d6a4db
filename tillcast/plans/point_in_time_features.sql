-- Store-day features from the rows loaded before noon (UTC) of the day after each date.
WITH kept AS (
  SELECT store_id, date, units_sold, promo_flag, epoch_us(loaded_at) AS loaded
  FROM sku_day_units
  WHERE units_sold IS NOT NULL AND NOT isnan(units_sold) AND units_sold >= 0
), views AS (
  SELECT DISTINCT store_id, date AS seen_on,
         date_diff('day', DATE '1970-01-01', date) * 86400000000 + 129600000000 AS load_limit
  FROM kept
), totals AS (
  SELECT v.store_id, v.seen_on, k.date, CAST(sum(units_sold) AS DOUBLE) AS total_units,
         CAST(max(promo_flag) AS INTEGER) AS any_promo,
         row_number() OVER (PARTITION BY v.store_id, v.seen_on ORDER BY k.date DESC) AS back
  FROM views v JOIN kept k ON k.store_id = v.store_id AND k.date <= v.seen_on AND k.loaded < v.load_limit
  GROUP BY v.store_id, v.seen_on, k.date
)
SELECT store_id, seen_on AS date,
       max(total_units) FILTER (WHERE back = 1) AS total_units,
       max(any_promo) FILTER (WHERE back = 1) AS any_promo,
       CAST(dayofweek(seen_on) + 1 AS INTEGER) AS dow,
       CAST(month(seen_on) AS INTEGER) AS month,
       max(total_units) FILTER (WHERE back = 2) AS lag_1,
       max(total_units) FILTER (WHERE back = 8) AS lag_7,
       avg(total_units) FILTER (WHERE back BETWEEN 2 AND 8) AS roll_mean_7,
       avg(total_units) FILTER (WHERE back BETWEEN 2 AND 29) AS roll_mean_28
FROM totals
GROUP BY store_id, seen_on
HAVING max(date) = seen_on AND count(*) >= 8
