-- Per raw CSV table and source column: rows, NULLs, empties, distinct values,
-- longest value and values carrying a glued note.
SELECT 'clienta_customers' AS table_name, 'customer_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS nulls, count(*) FILTER (WHERE customer_id = '') AS empties,
       count(DISTINCT customer_id) AS distinct_values, max(length(customer_id)) AS max_chars,
       count(*) FILTER (WHERE strpos(customer_id, '<--') > 0) AS annotated
FROM clienta_customers
UNION ALL
SELECT 'clienta_customers' AS table_name, 'first_name' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE first_name IS NULL) AS nulls, count(*) FILTER (WHERE first_name = '') AS empties,
       count(DISTINCT first_name) AS distinct_values, max(length(first_name)) AS max_chars,
       count(*) FILTER (WHERE strpos(first_name, '<--') > 0) AS annotated
FROM clienta_customers
UNION ALL
SELECT 'clienta_customers' AS table_name, 'last_name' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE last_name IS NULL) AS nulls, count(*) FILTER (WHERE last_name = '') AS empties,
       count(DISTINCT last_name) AS distinct_values, max(length(last_name)) AS max_chars,
       count(*) FILTER (WHERE strpos(last_name, '<--') > 0) AS annotated
FROM clienta_customers
UNION ALL
SELECT 'clienta_customers' AS table_name, 'email' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE email IS NULL) AS nulls, count(*) FILTER (WHERE email = '') AS empties,
       count(DISTINCT email) AS distinct_values, max(length(email)) AS max_chars,
       count(*) FILTER (WHERE strpos(email, '<--') > 0) AS annotated
FROM clienta_customers
UNION ALL
SELECT 'clienta_customers' AS table_name, 'loyalty_tier' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE loyalty_tier IS NULL) AS nulls, count(*) FILTER (WHERE loyalty_tier = '') AS empties,
       count(DISTINCT loyalty_tier) AS distinct_values, max(length(loyalty_tier)) AS max_chars,
       count(*) FILTER (WHERE strpos(loyalty_tier, '<--') > 0) AS annotated
FROM clienta_customers
UNION ALL
SELECT 'clienta_customers' AS table_name, 'signup_source' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE signup_source IS NULL) AS nulls, count(*) FILTER (WHERE signup_source = '') AS empties,
       count(DISTINCT signup_source) AS distinct_values, max(length(signup_source)) AS max_chars,
       count(*) FILTER (WHERE strpos(signup_source, '<--') > 0) AS annotated
FROM clienta_customers
UNION ALL
SELECT 'clienta_customers' AS table_name, 'is_active' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE is_active IS NULL) AS nulls, count(*) FILTER (WHERE is_active = '') AS empties,
       count(DISTINCT is_active) AS distinct_values, max(length(is_active)) AS max_chars,
       count(*) FILTER (WHERE strpos(is_active, '<--') > 0) AS annotated
FROM clienta_customers
UNION ALL
SELECT 'clientc_customers' AS table_name, 'customer_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS nulls, count(*) FILTER (WHERE customer_id = '') AS empties,
       count(DISTINCT customer_id) AS distinct_values, max(length(customer_id)) AS max_chars,
       count(*) FILTER (WHERE strpos(customer_id, '<--') > 0) AS annotated
FROM clientc_customers
UNION ALL
SELECT 'clientc_customers' AS table_name, 'customer_name' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE customer_name IS NULL) AS nulls, count(*) FILTER (WHERE customer_name = '') AS empties,
       count(DISTINCT customer_name) AS distinct_values, max(length(customer_name)) AS max_chars,
       count(*) FILTER (WHERE strpos(customer_name, '<--') > 0) AS annotated
FROM clientc_customers
UNION ALL
SELECT 'clientc_customers' AS table_name, 'email' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE email IS NULL) AS nulls, count(*) FILTER (WHERE email = '') AS empties,
       count(DISTINCT email) AS distinct_values, max(length(email)) AS max_chars,
       count(*) FILTER (WHERE strpos(email, '<--') > 0) AS annotated
FROM clientc_customers
UNION ALL
SELECT 'clientc_customers' AS table_name, 'segment' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE segment IS NULL) AS nulls, count(*) FILTER (WHERE segment = '') AS empties,
       count(DISTINCT segment) AS distinct_values, max(length(segment)) AS max_chars,
       count(*) FILTER (WHERE strpos(segment, '<--') > 0) AS annotated
FROM clientc_customers
UNION ALL
SELECT 'clientc_customers' AS table_name, 'is_active' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE is_active IS NULL) AS nulls, count(*) FILTER (WHERE is_active = '') AS empties,
       count(DISTINCT is_active) AS distinct_values, max(length(is_active)) AS max_chars,
       count(*) FILTER (WHERE strpos(is_active, '<--') > 0) AS annotated
FROM clientc_customers
UNION ALL
SELECT 'clienta_products' AS table_name, 'sku' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE sku IS NULL) AS nulls, count(*) FILTER (WHERE sku = '') AS empties,
       count(DISTINCT sku) AS distinct_values, max(length(sku)) AS max_chars,
       count(*) FILTER (WHERE strpos(sku, '<--') > 0) AS annotated
FROM clienta_products
UNION ALL
SELECT 'clienta_products' AS table_name, 'product_name' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE product_name IS NULL) AS nulls, count(*) FILTER (WHERE product_name = '') AS empties,
       count(DISTINCT product_name) AS distinct_values, max(length(product_name)) AS max_chars,
       count(*) FILTER (WHERE strpos(product_name, '<--') > 0) AS annotated
FROM clienta_products
UNION ALL
SELECT 'clienta_products' AS table_name, 'category' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE category IS NULL) AS nulls, count(*) FILTER (WHERE category = '') AS empties,
       count(DISTINCT category) AS distinct_values, max(length(category)) AS max_chars,
       count(*) FILTER (WHERE strpos(category, '<--') > 0) AS annotated
FROM clienta_products
UNION ALL
SELECT 'clienta_products' AS table_name, 'unit_price' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE unit_price IS NULL) AS nulls, count(*) FILTER (WHERE unit_price = '') AS empties,
       count(DISTINCT unit_price) AS distinct_values, max(length(unit_price)) AS max_chars,
       count(*) FILTER (WHERE strpos(unit_price, '<--') > 0) AS annotated
FROM clienta_products
UNION ALL
SELECT 'clienta_products' AS table_name, 'currency' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE currency IS NULL) AS nulls, count(*) FILTER (WHERE currency = '') AS empties,
       count(DISTINCT currency) AS distinct_values, max(length(currency)) AS max_chars,
       count(*) FILTER (WHERE strpos(currency, '<--') > 0) AS annotated
FROM clienta_products
UNION ALL
SELECT 'clienta_products' AS table_name, 'is_active' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE is_active IS NULL) AS nulls, count(*) FILTER (WHERE is_active = '') AS empties,
       count(DISTINCT is_active) AS distinct_values, max(length(is_active)) AS max_chars,
       count(*) FILTER (WHERE strpos(is_active, '<--') > 0) AS annotated
FROM clienta_products
UNION ALL
SELECT 'clientc_products' AS table_name, 'sku' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE sku IS NULL) AS nulls, count(*) FILTER (WHERE sku = '') AS empties,
       count(DISTINCT sku) AS distinct_values, max(length(sku)) AS max_chars,
       count(*) FILTER (WHERE strpos(sku, '<--') > 0) AS annotated
FROM clientc_products
UNION ALL
SELECT 'clientc_products' AS table_name, 'product_name' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE product_name IS NULL) AS nulls, count(*) FILTER (WHERE product_name = '') AS empties,
       count(DISTINCT product_name) AS distinct_values, max(length(product_name)) AS max_chars,
       count(*) FILTER (WHERE strpos(product_name, '<--') > 0) AS annotated
FROM clientc_products
UNION ALL
SELECT 'clientc_products' AS table_name, 'category' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE category IS NULL) AS nulls, count(*) FILTER (WHERE category = '') AS empties,
       count(DISTINCT category) AS distinct_values, max(length(category)) AS max_chars,
       count(*) FILTER (WHERE strpos(category, '<--') > 0) AS annotated
FROM clientc_products
UNION ALL
SELECT 'clientc_products' AS table_name, 'unit_price' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE unit_price IS NULL) AS nulls, count(*) FILTER (WHERE unit_price = '') AS empties,
       count(DISTINCT unit_price) AS distinct_values, max(length(unit_price)) AS max_chars,
       count(*) FILTER (WHERE strpos(unit_price, '<--') > 0) AS annotated
FROM clientc_products
UNION ALL
SELECT 'clientc_products' AS table_name, 'currency' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE currency IS NULL) AS nulls, count(*) FILTER (WHERE currency = '') AS empties,
       count(DISTINCT currency) AS distinct_values, max(length(currency)) AS max_chars,
       count(*) FILTER (WHERE strpos(currency, '<--') > 0) AS annotated
FROM clientc_products
UNION ALL
SELECT 'clientc_products' AS table_name, 'is_active' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE is_active IS NULL) AS nulls, count(*) FILTER (WHERE is_active = '') AS empties,
       count(DISTINCT is_active) AS distinct_values, max(length(is_active)) AS max_chars,
       count(*) FILTER (WHERE strpos(is_active, '<--') > 0) AS annotated
FROM clientc_products
UNION ALL
SELECT 'clienta_orders' AS table_name, 'order_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE order_id IS NULL) AS nulls, count(*) FILTER (WHERE order_id = '') AS empties,
       count(DISTINCT order_id) AS distinct_values, max(length(order_id)) AS max_chars,
       count(*) FILTER (WHERE strpos(order_id, '<--') > 0) AS annotated
FROM clienta_orders
UNION ALL
SELECT 'clienta_orders' AS table_name, 'customer_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS nulls, count(*) FILTER (WHERE customer_id = '') AS empties,
       count(DISTINCT customer_id) AS distinct_values, max(length(customer_id)) AS max_chars,
       count(*) FILTER (WHERE strpos(customer_id, '<--') > 0) AS annotated
FROM clienta_orders
UNION ALL
SELECT 'clienta_orders' AS table_name, 'order_date' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE order_date IS NULL) AS nulls, count(*) FILTER (WHERE order_date = '') AS empties,
       count(DISTINCT order_date) AS distinct_values, max(length(order_date)) AS max_chars,
       count(*) FILTER (WHERE strpos(order_date, '<--') > 0) AS annotated
FROM clienta_orders
UNION ALL
SELECT 'clienta_orders' AS table_name, 'order_status' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE order_status IS NULL) AS nulls, count(*) FILTER (WHERE order_status = '') AS empties,
       count(DISTINCT order_status) AS distinct_values, max(length(order_status)) AS max_chars,
       count(*) FILTER (WHERE strpos(order_status, '<--') > 0) AS annotated
FROM clienta_orders
UNION ALL
SELECT 'clienta_orders' AS table_name, 'channel' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE channel IS NULL) AS nulls, count(*) FILTER (WHERE channel = '') AS empties,
       count(DISTINCT channel) AS distinct_values, max(length(channel)) AS max_chars,
       count(*) FILTER (WHERE strpos(channel, '<--') > 0) AS annotated
FROM clienta_orders
UNION ALL
SELECT 'clientc_orders' AS table_name, 'order_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE order_id IS NULL) AS nulls, count(*) FILTER (WHERE order_id = '') AS empties,
       count(DISTINCT order_id) AS distinct_values, max(length(order_id)) AS max_chars,
       count(*) FILTER (WHERE strpos(order_id, '<--') > 0) AS annotated
FROM clientc_orders
UNION ALL
SELECT 'clientc_orders' AS table_name, 'customer_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS nulls, count(*) FILTER (WHERE customer_id = '') AS empties,
       count(DISTINCT customer_id) AS distinct_values, max(length(customer_id)) AS max_chars,
       count(*) FILTER (WHERE strpos(customer_id, '<--') > 0) AS annotated
FROM clientc_orders
UNION ALL
SELECT 'clientc_orders' AS table_name, 'order_date' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE order_date IS NULL) AS nulls, count(*) FILTER (WHERE order_date = '') AS empties,
       count(DISTINCT order_date) AS distinct_values, max(length(order_date)) AS max_chars,
       count(*) FILTER (WHERE strpos(order_date, '<--') > 0) AS annotated
FROM clientc_orders
UNION ALL
SELECT 'clientc_orders' AS table_name, 'order_status' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE order_status IS NULL) AS nulls, count(*) FILTER (WHERE order_status = '') AS empties,
       count(DISTINCT order_status) AS distinct_values, max(length(order_status)) AS max_chars,
       count(*) FILTER (WHERE strpos(order_status, '<--') > 0) AS annotated
FROM clientc_orders
UNION ALL
SELECT 'clientc_payments' AS table_name, 'payment_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE payment_id IS NULL) AS nulls, count(*) FILTER (WHERE payment_id = '') AS empties,
       count(DISTINCT payment_id) AS distinct_values, max(length(payment_id)) AS max_chars,
       count(*) FILTER (WHERE strpos(payment_id, '<--') > 0) AS annotated
FROM clientc_payments
UNION ALL
SELECT 'clientc_payments' AS table_name, 'order_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE order_id IS NULL) AS nulls, count(*) FILTER (WHERE order_id = '') AS empties,
       count(DISTINCT order_id) AS distinct_values, max(length(order_id)) AS max_chars,
       count(*) FILTER (WHERE strpos(order_id, '<--') > 0) AS annotated
FROM clientc_payments
UNION ALL
SELECT 'clientc_payments' AS table_name, 'payment_method' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE payment_method IS NULL) AS nulls, count(*) FILTER (WHERE payment_method = '') AS empties,
       count(DISTINCT payment_method) AS distinct_values, max(length(payment_method)) AS max_chars,
       count(*) FILTER (WHERE strpos(payment_method, '<--') > 0) AS annotated
FROM clientc_payments
UNION ALL
SELECT 'clientc_payments' AS table_name, 'amount' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE amount IS NULL) AS nulls, count(*) FILTER (WHERE amount = '') AS empties,
       count(DISTINCT amount) AS distinct_values, max(length(amount)) AS max_chars,
       count(*) FILTER (WHERE strpos(amount, '<--') > 0) AS annotated
FROM clientc_payments
UNION ALL
SELECT 'clientc_payments' AS table_name, 'currency' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE currency IS NULL) AS nulls, count(*) FILTER (WHERE currency = '') AS empties,
       count(DISTINCT currency) AS distinct_values, max(length(currency)) AS max_chars,
       count(*) FILTER (WHERE strpos(currency, '<--') > 0) AS annotated
FROM clientc_payments
UNION ALL
SELECT 'clientc_payments' AS table_name, 'status' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE status IS NULL) AS nulls, count(*) FILTER (WHERE status = '') AS empties,
       count(DISTINCT status) AS distinct_values, max(length(status)) AS max_chars,
       count(*) FILTER (WHERE strpos(status, '<--') > 0) AS annotated
FROM clientc_payments
