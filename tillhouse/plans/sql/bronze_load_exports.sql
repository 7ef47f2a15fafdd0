WITH files AS (
    SELECT DISTINCT source_table, file_name
    FROM export_lines
    WHERE source_table IN
        ('crm_cust_info', 'crm_prd_info', 'crm_sales_details', 'erp_cust_info', 'erp_locations')
),
counted AS (
    SELECT source_table, file_name, count(line_text) AS data_lines, count(reason) AS bad_lines,
           count(*) FILTER (loaded) AS rows_loaded
    FROM files LEFT JOIN checked_export_lines USING (source_table, file_name)
    GROUP BY ALL
)
SELECT *, if(bad_lines > 10, 'refused', 'loaded') AS status,
       (sum(rows_loaded) OVER (PARTITION BY source_table))::BIGINT AS table_rows
FROM counted
