-- Product catalogs of both clients: first landed row per (client, sku), one-place
-- price from plain decimal text, parsed active flag and ordered anomaly codes.
WITH rows_all AS (
  SELECT *, 'A' AS source_client FROM clienta_products
  WHERE NOT coalesce(lower(sku) LIKE '%end of file%', false)
  UNION ALL BY NAME
  SELECT *, 'C' AS source_client FROM clientc_products
  WHERE NOT coalesce(lower(sku) LIKE '%end of file%', false)
), firsts AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(unit_price), '[+-]?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(trim(unit_price) AS DECIMAL(12,1)) END AS price1,
    CASE WHEN regexp_full_match(trim(unit_price), '[+-]?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(trim(unit_price) AS DECIMAL(12,2)) END AS price2
  FROM (SELECT *, row_number() OVER (PARTITION BY source_client, sku ORDER BY src_file, src_line) AS rn
        FROM rows_all) WHERE rn = 1
)
SELECT sku, source_client, product_name, category, price1 AS unit_price, currency,
       CASE WHEN lower(trim(regexp_replace(is_active, '\s*<--.*', ''))) IN ('true','t','yes','y','on','1')
            THEN 1 ELSE 0 END AS is_active,
       CASE WHEN len(r) = 0 THEN 1 ELSE 0 END AS is_valid, r AS anomaly_reason
FROM (
  SELECT *, list_filter([
    CASE WHEN sku IS NULL OR sku = '' THEN 'missing_sku' END,
    CASE WHEN price2 < 0 THEN 'negative_price' END
  ], lambda x: x IS NOT NULL) AS r
  FROM firsts
)
