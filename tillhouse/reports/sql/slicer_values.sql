WITH offered(slicer, slicer_value) AS (
    SELECT 'year', order_year::VARCHAR FROM order_calendar WHERE order_year <> 2020
    UNION SELECT 'year', NULL FROM shown_lines WHERE order_date IS NULL
    UNION SELECT 'province', province FROM shown_lines
    UNION SELECT 'customer_segment', customer_segment FROM shown_lines
    UNION SELECT 'price_tier', price_tier FROM shown_lines
)
SELECT *, (row_number() OVER (PARTITION BY slicer ORDER BY slicer_value NULLS FIRST))::INT
           AS list_position
FROM offered
