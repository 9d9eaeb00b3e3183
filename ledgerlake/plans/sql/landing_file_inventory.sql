-- Every landed path of both clients with feed, arrival time, size and loaded CSV rows.
SELECT file_name AS file_path, 'xml' AS feed, NULL AS csv_table, landed_at AT TIME ZONE 'UTC' AS landed_at, length(raw_text) AS chars,
       NULL::BIGINT AS csv_rows FROM clienta_xml_fragments
UNION ALL
SELECT file_name, 'json', NULL, landed_at AT TIME ZONE 'UTC', length(raw_text), NULL FROM clientc_json_raw
UNION ALL
  SELECT src_file AS file_path, 'csv' AS feed, 'clienta_customers' AS csv_table, NULL::TIMESTAMP AS landed_at, NULL::BIGINT AS chars, count(*) AS csv_rows FROM clienta_customers GROUP BY src_file
UNION ALL
  SELECT src_file AS file_path, 'csv' AS feed, 'clientc_customers' AS csv_table, NULL::TIMESTAMP AS landed_at, NULL::BIGINT AS chars, count(*) AS csv_rows FROM clientc_customers GROUP BY src_file
UNION ALL
  SELECT src_file AS file_path, 'csv' AS feed, 'clienta_products' AS csv_table, NULL::TIMESTAMP AS landed_at, NULL::BIGINT AS chars, count(*) AS csv_rows FROM clienta_products GROUP BY src_file
UNION ALL
  SELECT src_file AS file_path, 'csv' AS feed, 'clientc_products' AS csv_table, NULL::TIMESTAMP AS landed_at, NULL::BIGINT AS chars, count(*) AS csv_rows FROM clientc_products GROUP BY src_file
UNION ALL
  SELECT src_file AS file_path, 'csv' AS feed, 'clienta_orders' AS csv_table, NULL::TIMESTAMP AS landed_at, NULL::BIGINT AS chars, count(*) AS csv_rows FROM clienta_orders GROUP BY src_file
UNION ALL
  SELECT src_file AS file_path, 'csv' AS feed, 'clientc_orders' AS csv_table, NULL::TIMESTAMP AS landed_at, NULL::BIGINT AS chars, count(*) AS csv_rows FROM clientc_orders GROUP BY src_file
UNION ALL
  SELECT src_file AS file_path, 'csv' AS feed, 'clientc_payments' AS csv_table, NULL::TIMESTAMP AS landed_at, NULL::BIGINT AS chars, count(*) AS csv_rows FROM clientc_payments GROUP BY src_file
