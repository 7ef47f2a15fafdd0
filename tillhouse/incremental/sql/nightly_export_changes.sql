WITH versions AS (
    SELECT ord_id, coalesce(exported_at, TIMESTAMP '0001-01-01') AS moment, count(*) AS lines,
           exported_at, coalesce(sum(qty::DECIMAL(20, 0) * unit_price), 0) AS sales,
           min(order_date)::DATE AS placed
    FROM (SELECT * FROM crm_sales_details UNION ALL BY NAME SELECT * FROM crm_sales_delta)
    WHERE ord_id IS NOT NULL
    GROUP BY ord_id, exported_at
),
changes AS (
    SELECT this.exported_at, this.lines - coalesce(earlier.lines, 0) AS lines,
           this.sales - coalesce(earlier.sales, 0) AS sales,
           CASE WHEN earlier.ord_id IS NOT NULL THEN 'restated'
                WHEN this.exported_at::DATE - this.placed > 7 THEN 'late'
                ELSE 'new' END AS kind
    FROM versions AS this
    ASOF LEFT JOIN versions AS earlier
        ON this.ord_id = earlier.ord_id AND this.moment > earlier.moment
    WHERE this.exported_at IS NOT NULL
)
SELECT exported_at, count(*) FILTER (kind = 'new') AS new_orders,
       count(*) FILTER (kind = 'late') AS late_orders,
       count(*) FILTER (kind = 'restated') AS restated_orders,
       sum(lines)::BIGINT AS lines_change, sum(sales) AS sales_change
FROM changes
GROUP BY exported_at
