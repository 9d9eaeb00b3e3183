-- Records per bronze source: XML records (opening tags of the cleaned text), JSON
-- transaction elements of the comment-free documents, and each CSV table's rows
-- with footer rows and repeated loads of a line.
WITH xml AS (
  SELECT sum(len(regexp_extract_all(
           regexp_replace(regexp_replace(raw_text, '-{5}\s*(START|END)\s+OF\s+FILE[^\n]*-{5}', '', 'g'),
                          '</?SalesData[^>]*>', '', 'g'),
           '<Transaction(?:\s[^>]*)?>'))) AS n
  FROM clienta_xml_fragments
), js AS (
  SELECT sum(coalesce(json_array_length(try_cast(regexp_replace(
           regexp_replace(raw_text, '-{5}\s*(START|END)\s+OF\s+FILE[^\n]*-{5}', '', 'g'),
           '("(?:[^"\\]|\\.)*")|//[^\n]*', '\1', 'g') AS JSON), '$.transactions'), 0)) AS n
  FROM clientc_json_raw
), counts AS (
  SELECT 'xml_transactions' AS source, coalesce(n, 0) AS rows, 0 AS footer_rows, 0 AS repeated_rows FROM xml
  UNION ALL
  SELECT 'json_transactions', coalesce(n, 0), 0, 0 FROM js
  UNION ALL
  SELECT 'clienta_customers' AS source, count(*) AS rows,
         count(*) FILTER (WHERE lower(customer_id) LIKE '%end of file%') AS footer_rows,
         count(*) - count(DISTINCT (src_file, src_line)) AS repeated_rows
  FROM clienta_customers
  UNION ALL
  SELECT 'clientc_customers' AS source, count(*) AS rows,
         count(*) FILTER (WHERE lower(customer_id) LIKE '%end of file%') AS footer_rows,
         count(*) - count(DISTINCT (src_file, src_line)) AS repeated_rows
  FROM clientc_customers
  UNION ALL
  SELECT 'clienta_products' AS source, count(*) AS rows,
         count(*) FILTER (WHERE lower(sku) LIKE '%end of file%') AS footer_rows,
         count(*) - count(DISTINCT (src_file, src_line)) AS repeated_rows
  FROM clienta_products
  UNION ALL
  SELECT 'clientc_products' AS source, count(*) AS rows,
         count(*) FILTER (WHERE lower(sku) LIKE '%end of file%') AS footer_rows,
         count(*) - count(DISTINCT (src_file, src_line)) AS repeated_rows
  FROM clientc_products
  UNION ALL
  SELECT 'clienta_orders' AS source, count(*) AS rows,
         count(*) FILTER (WHERE lower(order_id) LIKE '%end of file%') AS footer_rows,
         count(*) - count(DISTINCT (src_file, src_line)) AS repeated_rows
  FROM clienta_orders
  UNION ALL
  SELECT 'clientc_orders' AS source, count(*) AS rows,
         count(*) FILTER (WHERE lower(order_id) LIKE '%end of file%') AS footer_rows,
         count(*) - count(DISTINCT (src_file, src_line)) AS repeated_rows
  FROM clientc_orders
  UNION ALL
  SELECT 'clientc_payments' AS source, count(*) AS rows,
         count(*) FILTER (WHERE lower(payment_id) LIKE '%end of file%') AS footer_rows,
         count(*) - count(DISTINCT (src_file, src_line)) AS repeated_rows
  FROM clientc_payments
)
SELECT source, rows, footer_rows, repeated_rows, rows - footer_rows AS kept_rows FROM counts
