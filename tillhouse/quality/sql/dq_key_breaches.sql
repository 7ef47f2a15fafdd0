WITH counted AS (
    SELECT source_table, nullif(upper(trim(code, ' ')), '') AS key_value, count(*) AS source_rows
    FROM (
        SELECT 'crm_cust_info' AS source_table, cust_key AS code FROM crm_cust_info
        UNION ALL SELECT 'crm_prd_info', prd_key FROM crm_prd_info
        UNION ALL SELECT 'erp_cust_info', cust_key FROM erp_cust_info
        UNION ALL SELECT 'erp_locations', cust_key FROM erp_locations
    )
    GROUP BY ALL
)
SELECT source_table, key_value, 'null_key' AS breach, source_rows
FROM counted
WHERE source_table LIKE 'crm%' AND key_value IS NULL
UNION ALL
SELECT source_table, key_value, 'repeated_key', source_rows
FROM counted
WHERE source_table LIKE 'erp%' AND source_rows > 1
  AND key_value IN (SELECT key_value FROM counted WHERE source_table = 'crm_cust_info')
