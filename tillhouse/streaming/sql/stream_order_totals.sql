SELECT ord_id, exported_at, count(*) OVER (PARTITION BY ord_id) AS exports_seen,
       count(*) AS line_count, coalesce(sum(qty), 0)::BIGINT AS units,
       coalesce(sum(qty::DECIMAL(20, 0) * unit_price), 0) AS order_value
FROM crm_sales_delta
WHERE ord_id IS NOT NULL
GROUP BY ord_id, exported_at
QUALIFY exported_at = max(exported_at) OVER (PARTITION BY ord_id)
