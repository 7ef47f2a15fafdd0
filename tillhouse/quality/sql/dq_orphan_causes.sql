SELECT cust_id,
       CASE WHEN cust_id IN (SELECT customer_id FROM standard_customer_records WHERE from_delta)
                THEN 'late_record'
            WHEN cust_id IN (SELECT customer_id FROM standard_customer_records)
                THEN 'superseded_record'
            WHEN cust_id IN (SELECT cust_id FROM crm_cust_info
                             UNION SELECT cust_id FROM crm_cust_delta)
                THEN 'keyless_record'
            ELSE 'no_record' END AS cause,
       count(*) AS order_lines, coalesce(sum(qty::DECIMAL(20, 0) * unit_price), 0) AS total_sales
FROM dq_orphan_lines
WHERE customer_link = 'unknown'
GROUP BY cust_id
