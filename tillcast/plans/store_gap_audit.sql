-- Per store: first and last sale day, sale days, missing calendar days and the longest gap.
WITH days AS (
  SELECT DISTINCT store_id, date FROM sku_day_units
  WHERE units_sold IS NOT NULL AND NOT isnan(units_sold) AND units_sold >= 0
), gaps AS (
  SELECT store_id, date,
         date_diff('day', lag(date) OVER (PARTITION BY store_id ORDER BY date), date) - 1 AS gap
  FROM days
)
SELECT store_id, min(date) AS first_date, max(date) AS last_date,
       CAST(count(*) AS BIGINT) AS sale_days,
       CAST(date_diff('day', min(date), max(date)) + 1 - count(*) AS BIGINT) AS missing_days,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap
FROM gaps GROUP BY store_id
