WITH measured AS (
    SELECT rule_id, metric, min_value, max_value,
           sum(qty::DECIMAL(20, 0) * unit_price)::DOUBLE AS sold,
           sum(qty::DECIMAL(20, 0) * (unit_price - cost))::DOUBLE AS earned,
           MAP {'total_sales': sold, 'total_gross_profit': earned,
                'profit_margin': earned / nullif(sold, 0),
                'total_orders': count(DISTINCT order_id),
                'unique_customers': count(DISTINCT cust_key)} AS metrics
    FROM kpi_thresholds AS band
    LEFT JOIN valued_lines AS line
      ON (band.order_year IS NULL OR band.order_year = line.order_year)
     AND (band.category IS NULL OR band.category = line.category)
    GROUP BY rule_id, metric, min_value, max_value
)
SELECT rule_id, metric, metrics[metric] AS actual_value,
       CASE WHEN NOT map_contains(metrics, metric) THEN 'unknown_metric'
            WHEN actual_value IS NULL THEN 'no_data'
            WHEN actual_value < min_value THEN 'too_low'
            WHEN actual_value > max_value THEN 'too_high'
            ELSE 'pass' END AS status
FROM measured
