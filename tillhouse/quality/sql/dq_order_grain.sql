SELECT ord_id, count(*) AS line_count, count(*) - count(DISTINCT line) AS repeated_lines,
       count(DISTINCT cust_id) AS customer_ids, count(DISTINCT order_date::DATE) AS order_days,
       count(DISTINCT nullif(upper(trim(channel, ' ')), '')) AS channels
FROM crm_sales_details AS line
WHERE ord_id IS NOT NULL
GROUP BY ord_id
HAVING repeated_lines > 0 OR customer_ids > 1 OR order_days > 1 OR channels > 1
