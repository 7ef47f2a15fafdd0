WITH checks(check_name, violations) AS (
    SELECT 'null_customer_ids', count(*) FROM crm_cust_info WHERE cust_id IS NULL
    UNION ALL SELECT 'duplicate_customer_ids', count(cust_id) FROM dq_customer_ids
    UNION ALL SELECT 'product_date_ranges', count(*) FROM dq_product_date_ranges
    UNION ALL SELECT 'order_date_sequence', count(*) FROM dq_order_date_sequence
    UNION ALL SELECT 'sales_values', count(*) FROM dq_sales_value_rules
    UNION ALL SELECT 'missing_dimension_keys', count(*) FROM dq_orphan_lines
    UNION ALL SELECT 'key_breaches', count(*) FROM dq_key_breaches
    UNION ALL SELECT 'text_widths', sum(rows_over)::BIGINT FROM dq_width_breaches
    UNION ALL SELECT 'layer_counts', count(*) FROM dq_layer_reconciliation WHERE status = 'fail'
    UNION ALL SELECT 'kpi_bands', count(*) FROM dq_kpi_thresholds WHERE status <> 'pass'
)
SELECT *, if(violations = 0, 'pass', 'fail') AS status, max(violations) OVER () = 0 AS release_ok
FROM checks
