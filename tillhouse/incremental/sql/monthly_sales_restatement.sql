WITH sides AS (
    SELECT false AS merged, order_date, order_channel, qty::DECIMAL(20, 0) * unit_price AS sales
    FROM silver_fact_orders
    UNION ALL
    SELECT true, order_date, order_channel, qty::DECIMAL(20, 0) * unit_price FROM fact_orders_merge
)
SELECT date_trunc('month', order_date)::DATE AS month_start, order_channel,
       count(*) FILTER (NOT merged) AS lines_before, count(*) FILTER (merged) AS lines_after,
       coalesce(sum(sales) FILTER (NOT merged), 0) AS sales_before,
       coalesce(sum(sales) FILTER (merged), 0) AS sales_after,
       sales_after - sales_before AS sales_change,
       lines_before > 0 AND (lines_before <> lines_after OR sales_change <> 0) AS restated
FROM sides
GROUP BY 1, 2
