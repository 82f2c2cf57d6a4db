-- Improvement of the trailing 7-row mean over the naive 7-row lag on the holdout.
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
SELECT avg(abs(total_units - roll_mean_7)) AS mae, avg(abs(total_units - lag_7)) AS baseline_mae,
       CASE WHEN avg(abs(total_units - lag_7)) = 0 THEN NULL
            ELSE (1 - avg(abs(total_units - roll_mean_7)) / avg(abs(total_units - lag_7))) * 100
       END AS improvement_pct
FROM labelled WHERE split = 'test'
