-- Notes glued to the last CSV column after the first '<--', counted per table.
WITH v AS (
  SELECT 'clienta_customers' AS table_name, is_active AS value FROM clienta_customers
  UNION ALL
  SELECT 'clientc_customers' AS table_name, is_active AS value FROM clientc_customers
  UNION ALL
  SELECT 'clienta_products' AS table_name, is_active AS value FROM clienta_products
  UNION ALL
  SELECT 'clientc_products' AS table_name, is_active AS value FROM clientc_products
  UNION ALL
  SELECT 'clienta_orders' AS table_name, channel AS value FROM clienta_orders
  UNION ALL
  SELECT 'clientc_orders' AS table_name, order_status AS value FROM clientc_orders
  UNION ALL
  SELECT 'clientc_payments' AS table_name, status AS value FROM clientc_payments
), n AS (
  SELECT table_name, value,
         regexp_replace(substr(value, strpos(value, '<--') + 3), '^\s+|\s+$', '', 'g') AS note
  FROM v WHERE strpos(value, '<--') > 0
)
SELECT table_name, note, count(*) AS rows, min(value) AS example_value FROM n GROUP BY table_name, note
