-- Mean and population deviation of each model feature over training rows.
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
  SELECT unnest(['total_units', 'any_promo', 'dow', 'month', 'lag_1', 'lag_7',
                 'roll_mean_7', 'roll_mean_28']) AS feature,
         unnest([0, 1, 2, 3, 4, 5, 6, 7]) AS position,
         unnest([avg(total_units), avg(any_promo), avg(dow), avg(month), avg(lag_1), avg(lag_7),
                 avg(roll_mean_7), avg(roll_mean_28)]) AS mean,
         unnest([stddev_pop(total_units), stddev_pop(any_promo), stddev_pop(dow),
                 stddev_pop(month), stddev_pop(lag_1), stddev_pop(lag_7),
                 stddev_pop(roll_mean_7), stddev_pop(roll_mean_28)]) AS sd
  FROM labelled WHERE split = 'train'
)
SELECT feature, CAST(position AS INTEGER) AS position, CAST(mean AS DOUBLE) AS mean,
       CAST(CASE WHEN sd = 0 THEN 1.0 ELSE sd END AS DOUBLE) AS scale
FROM stats
