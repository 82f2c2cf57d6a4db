-- One-row audit of cleaning: counts by reason and the dropped share.
SELECT raw_rows, kept_rows, raw_rows - kept_rows AS dropped_rows,
       null_rows, nan_rows, negative_rows,
       CASE WHEN raw_rows = 0 THEN NULL
            ELSE CAST(raw_rows - kept_rows AS DOUBLE) / raw_rows END AS dropped_share
FROM (
  SELECT CAST(count(*) AS BIGINT) AS raw_rows,
         CAST(count(*) FILTER (WHERE units_sold IS NOT NULL AND NOT isnan(units_sold)
                               AND units_sold >= 0) AS BIGINT) AS kept_rows,
         CAST(count(*) FILTER (WHERE units_sold IS NULL) AS BIGINT) AS null_rows,
         CAST(count(*) FILTER (WHERE isnan(units_sold)) AS BIGINT) AS nan_rows,
         CAST(count(*) FILTER (WHERE NOT isnan(units_sold) AND units_sold < 0) AS BIGINT)
           AS negative_rows
  FROM sku_day_units
) AS counts
