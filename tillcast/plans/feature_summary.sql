-- Number of stores with feature rows and number of feature rows.
WITH totals AS (
  SELECT store_id, date
  FROM sku_day_units
  WHERE units_sold IS NOT NULL AND NOT isnan(units_sold) AND units_sold >= 0
  GROUP BY store_id, date
), numbered AS (
  SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY date) AS rn FROM totals
)
SELECT CAST(count(DISTINCT store_id) AS BIGINT) AS n_stores, CAST(count(*) AS BIGINT) AS n_rows
FROM numbered WHERE rn > 7
