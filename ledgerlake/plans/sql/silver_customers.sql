-- Customer master of both clients: first landed row per (client, id), split names,
-- checked e-mail, parsed active flag and ordered anomaly codes.
WITH rows_all AS (
  SELECT customer_id, 'A' AS source_client, first_name, last_name, email,
         loyalty_tier AS tier, signup_source, is_active, src_file, src_line
  FROM clienta_customers
  WHERE NOT coalesce(lower(customer_id) LIKE '%end of file%', false)
  UNION ALL
  SELECT customer_id, 'C', split_part(customer_name, ' ', 1),
         CASE WHEN strpos(customer_name, ' ') > 0
              THEN nullif(trim(substr(customer_name, strpos(customer_name, ' ') + 1)), '') END,
         email, segment, NULL, is_active, src_file, src_line
  FROM clientc_customers
  WHERE NOT coalesce(lower(customer_id) LIKE '%end of file%', false)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_client, customer_id ORDER BY src_file, src_line) AS rn
  FROM rows_all
), firsts AS (
  SELECT *, coalesce(regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+\.[A-Za-z]{2,}'), false) AS ok
  FROM ranked WHERE rn = 1
)
SELECT customer_id, source_client, first_name, last_name, email, ok AS is_email_valid, tier,
       signup_source,
       CASE WHEN lower(trim(regexp_replace(is_active, '\s*<--.*', ''))) IN ('true','t','yes','y','on','1')
            THEN 1 ELSE 0 END AS is_active,
       NULL AS extra_attributes,
       CASE WHEN len(r) = 0 THEN 1 ELSE 0 END AS is_valid, r AS anomaly_reason
FROM (
  SELECT *, list_filter([
    CASE WHEN customer_id IS NULL OR customer_id = '' THEN 'missing_customer_id' END,
    CASE WHEN first_name IS NULL OR first_name = '' THEN 'missing_first_name' END,
    CASE WHEN email IS NULL OR email = '' THEN 'missing_email' END,
    CASE WHEN NOT (email IS NULL OR email = '') AND NOT ok THEN 'invalid_email' END
  ], lambda x: x IS NOT NULL) AS r
  FROM firsts
)
