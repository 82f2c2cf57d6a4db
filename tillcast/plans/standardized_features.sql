-- Every feature row scaled with the mean and population deviation of the training rows.
WITH totals AS (
  SELECT store_id, date, CAST(sum(units_sold) AS DOUBLE) AS total_units,
         CAST(max(promo_flag) AS INTEGER) AS any_promo
  FROM sku_day_units
  WHERE units_sold IS NOT NULL AND NOT isnan(units_sold) AND units_sold >= 0
  GROUP BY store_id, date
), windows AS (
  SELECT store_id, date, total_units, any_promo,
         CAST(dayofweek(date) + 1 AS INTEGER) AS dow,
         CAST(month(date) AS INTEGER) AS month,
         lag(total_units, 1) OVER (PARTITION BY store_id ORDER BY date) AS lag_1,
         lag(total_units, 7) OVER (PARTITION BY store_id ORDER BY date) AS lag_7,
         avg(total_units) OVER (PARTITION BY store_id ORDER BY date
                                ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS roll_mean_7,
         avg(total_units) OVER (PARTITION BY store_id ORDER BY date
                                ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS roll_mean_28
  FROM totals
), features AS (SELECT * FROM windows WHERE lag_7 IS NOT NULL),
cut AS (SELECT CAST(max(date) - INTERVAL 60 DAY AS DATE) AS cutoff FROM features),
labelled AS (
  SELECT f.*, CASE WHEN f.date <= c.cutoff THEN 'train' ELSE 'test' END AS split, c.cutoff,
         row_number() OVER (PARTITION BY f.store_id ORDER BY f.date) AS rn
  FROM features f CROSS JOIN cut c
)
, stats AS (
  SELECT avg(total_units) AS m0, avg(any_promo) AS m1, avg(dow) AS m2, avg(month) AS m3,
         avg(lag_1) AS m4, avg(lag_7) AS m5, avg(roll_mean_7) AS m6, avg(roll_mean_28) AS m7,
         stddev_pop(total_units) AS s0, stddev_pop(any_promo) AS s1, stddev_pop(dow) AS s2,
         stddev_pop(month) AS s3, stddev_pop(lag_1) AS s4, stddev_pop(lag_7) AS s5,
         stddev_pop(roll_mean_7) AS s6, stddev_pop(roll_mean_28) AS s7
  FROM labelled WHERE split = 'train'
)
SELECT l.store_id, l.date, l.split,
       (l.total_units - m0) / CASE WHEN s0 = 0 THEN 1 ELSE s0 END AS total_units,
       (l.any_promo - m1) / CASE WHEN s1 = 0 THEN 1 ELSE s1 END AS any_promo,
       (l.dow - m2) / CASE WHEN s2 = 0 THEN 1 ELSE s2 END AS dow,
       (l.month - m3) / CASE WHEN s3 = 0 THEN 1 ELSE s3 END AS month,
       (l.lag_1 - m4) / CASE WHEN s4 = 0 THEN 1 ELSE s4 END AS lag_1,
       (l.lag_7 - m5) / CASE WHEN s5 = 0 THEN 1 ELSE s5 END AS lag_7,
       (l.roll_mean_7 - m6) / CASE WHEN s6 = 0 THEN 1 ELSE s6 END AS roll_mean_7,
       (l.roll_mean_28 - m7) / CASE WHEN s7 = 0 THEN 1 ELSE s7 END AS roll_mean_28
FROM labelled l CROSS JOIN stats
