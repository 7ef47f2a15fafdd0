WITH weeks AS (
    SELECT date_trunc('week', order_date)::DATE AS week_start, province, price_tier,
           customer_segment, sum(sales) AS total_sales, coalesce(sum(qty), 0)::BIGINT AS units
    FROM valued_lines
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT weeks.*, coalesce(earlier.total_sales, 0) AS previous_week_sales
FROM weeks
LEFT JOIN weeks AS earlier
  ON earlier.week_start = weeks.week_start - 7
 AND earlier.province IS NOT DISTINCT FROM weeks.province
 AND earlier.price_tier IS NOT DISTINCT FROM weeks.price_tier
 AND earlier.customer_segment IS NOT DISTINCT FROM weeks.customer_segment
