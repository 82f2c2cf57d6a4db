-- Per store and SKU: holdout errors of the trailing 7-row mean and the naive 7-row lag.
WITH totals AS (
  SELECT store_id, sku_id, date, CAST(sum(units_sold) AS DOUBLE) AS total_units
  FROM sku_day_units
  WHERE units_sold IS NOT NULL AND NOT isnan(units_sold) AND units_sold >= 0
  GROUP BY store_id, sku_id, date
), windows AS (
  SELECT store_id, sku_id, date, total_units,
         lag(total_units, 7) OVER (PARTITION BY store_id, sku_id ORDER BY date) AS lag_7,
         avg(total_units) OVER (PARTITION BY store_id, sku_id ORDER BY date
                                ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS roll_mean_7
  FROM totals
), features AS (SELECT * FROM windows WHERE lag_7 IS NOT NULL),
cut AS (SELECT CAST(max(date) - INTERVAL 60 DAY AS DATE) AS cutoff FROM features)
SELECT store_id, sku_id, CAST(count(*) AS BIGINT) AS n,
       avg(abs(total_units - roll_mean_7)) AS mae,
       sqrt(avg((total_units - roll_mean_7) * (total_units - roll_mean_7))) AS rmse,
       100 * avg(abs(total_units - roll_mean_7) / greatest(total_units, 1)) AS mape,
       avg(abs(total_units - lag_7)) AS baseline_mae,
       CASE WHEN avg(abs(total_units - lag_7)) = 0 THEN NULL
            ELSE (1 - avg(abs(total_units - roll_mean_7)) / avg(abs(total_units - lag_7))) * 100
       END AS improvement_pct
FROM features f, cut c WHERE f.date > c.cutoff
GROUP BY store_id, sku_id
