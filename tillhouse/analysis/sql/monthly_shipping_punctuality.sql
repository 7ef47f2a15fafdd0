WITH lines AS (
    SELECT order_date::DATE AS ordered, ship_date::DATE AS shipped, due_date::DATE AS due,
           nullif(upper(trim(channel, ' ')), '') AS order_channel
    FROM crm_sales_details
    WHERE order_date IS NOT NULL AND upper(trim(status, ' ')) IS DISTINCT FROM 'CANCELLED'
)
SELECT date_trunc('month', ordered)::DATE AS month_start, order_channel,
       count(*) AS line_count, count(shipped) AS shipped_lines,
       count(*) FILTER (shipped > due) AS late_lines,
       count(*) FILTER (shipped IS NULL AND due < DATE '2024-10-01') AS overdue_lines,
       late_lines / nullif(shipped_lines, 0) AS late_share,
       avg(shipped - ordered) FILTER (shipped >= ordered) AS avg_days_to_ship
FROM lines
GROUP BY month_start, order_channel
