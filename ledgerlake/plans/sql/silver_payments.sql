-- Client C payments, every row kept: rank by landed position within payment id,
-- two-place amount rounded to one place, refund-aware sign check.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY src_file, src_line) AS rn,
    CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(amount AS DECIMAL(12,2)) END AS amount2,
    regexp_replace(status, '\s*<--.*', '') AS status_clean
  FROM clientc_payments
  WHERE NOT coalesce(lower(payment_id) LIKE '%end of file%', false)
)
SELECT payment_id, 'C' AS source_client, order_id, payment_method,
       CAST(amount2 AS DECIMAL(12,1)) AS amount, currency, status_clean AS status,
       CASE WHEN len(r) = 0 THEN 1 ELSE 0 END AS is_valid, r AS anomaly_reason
FROM (
  SELECT *, list_filter([
    CASE WHEN payment_id IS NULL OR payment_id = '' THEN 'missing_payment_id' END,
    CASE WHEN order_id IS NULL OR order_id = '' THEN 'missing_order_id' END,
    CASE WHEN amount2 IS NULL THEN 'invalid_amount' END,
    CASE WHEN amount2 < 0 AND status_clean != 'REFUNDED' THEN 'unexpected_negative_amount' END,
    CASE WHEN rn > 1 THEN 'duplicate_payment_id' END
  ], lambda x: x IS NOT NULL) AS r
  FROM ranked
)
