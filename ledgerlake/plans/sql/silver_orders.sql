-- Order headers of both clients: first landed row per (client, order id), date read
-- in the accepted layouts, annotation removed from status and channel.
WITH rows_all AS (
  SELECT order_id, customer_id, order_date, order_status, channel, src_file, src_line, 'A' AS source_client
  FROM clienta_orders WHERE NOT coalesce(lower(order_id) LIKE '%end of file%', false)
  UNION ALL
  SELECT order_id, customer_id, order_date, order_status, NULL, src_file, src_line, 'C'
  FROM clientc_orders WHERE NOT coalesce(lower(order_id) LIKE '%end of file%', false)
), firsts AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?')
        THEN CASE WHEN try_strptime(order_date, ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M']) IS NOT NULL
                  THEN CAST(try_strptime(split_part(order_date, 'T', 1), '%Y-%m-%d') AS DATE) END
      WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE)
      WHEN regexp_full_match(order_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(order_date, '%d-%b-%Y') AS DATE)
    END AS order_date_parsed
  FROM (SELECT *, row_number() OVER (PARTITION BY source_client, order_id ORDER BY src_file, src_line) AS rn
        FROM rows_all) WHERE rn = 1
)
SELECT order_id, source_client, customer_id, order_date_parsed AS order_date,
       regexp_replace(order_status, '\s*<--.*', '') AS order_status,
       regexp_replace(channel, '\s*<--.*', '') AS order_channel,
       CASE WHEN len(r) = 0 THEN 1 ELSE 0 END AS is_valid, r AS anomaly_reason
FROM (
  SELECT *, list_filter([
    CASE WHEN order_id IS NULL OR order_id = '' THEN 'missing_order_id' END,
    CASE WHEN customer_id IS NULL OR customer_id = '' THEN 'missing_customer_id' END,
    CASE WHEN order_date IS NULL OR order_date = '' THEN 'missing_order_date' END,
    CASE WHEN NOT (order_date IS NULL OR order_date = '') AND order_date_parsed IS NULL
         THEN 'invalid_order_date_format' END
  ], lambda x: x IS NOT NULL) AS r
  FROM firsts
)
