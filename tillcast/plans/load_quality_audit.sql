-- One-row audit of raw loads: repeats, restated keys, late rows, unknown SKUs and stores.
WITH loads AS (
  SELECT store_id, sku_id, date, loaded_at, count(*) AS copies,
         max(CASE WHEN epoch_us(loaded_at) >= (date_diff('day', DATE '1970-01-01', date) + 2)
                      * 86400000000 THEN 1 ELSE 0 END) AS late
  FROM sku_day_units GROUP BY store_id, sku_id, date, loaded_at
), keys AS (
  SELECT count(*) AS versions, sum(copies) AS rows, sum(copies - 1) AS repeats,
         sum(late * copies) AS late_rows
  FROM loads GROUP BY store_id, sku_id, date
)
SELECT CAST(coalesce(sum(rows), 0) AS BIGINT) AS raw_rows,
       CAST(coalesce(sum(repeats), 0) AS BIGINT) AS exact_repeat_rows,
       CAST(count(*) FILTER (WHERE versions > 1) AS BIGINT) AS restated_keys,
       CAST(coalesce(sum(late_rows), 0) AS BIGINT) AS late_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM sku_day_units u
        WHERE NOT EXISTS (SELECT 1 FROM sku_master m WHERE m.sku_id = u.sku_id)) AS unknown_sku_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM sku_day_units u
        WHERE NOT EXISTS (SELECT 1 FROM store_master m WHERE m.store_id = u.store_id))
         AS unknown_store_rows
FROM keys
