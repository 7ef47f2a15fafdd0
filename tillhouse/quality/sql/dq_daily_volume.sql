WITH spanned AS (
    SELECT unnest(generate_series(min(order_date)::DATE,
                                  greatest(max(order_date)::DATE, DATE '2024-09-30'),
                                  INTERVAL 1 DAY))::DATE AS calendar_date
    FROM crm_sales_details
),
days AS (
    SELECT calendar_date, count(order_date) AS line_count
    FROM spanned LEFT JOIN crm_sales_details ON order_date::DATE = calendar_date
    GROUP BY calendar_date
),
compared AS (
    SELECT today.calendar_date, today.line_count, median(earlier.line_count) AS usual_lines
    FROM days AS today
    LEFT JOIN days AS earlier
        ON dayofweek(earlier.calendar_date) = dayofweek(today.calendar_date)
        AND today.calendar_date - earlier.calendar_date BETWEEN 7 AND 42
    GROUP BY ALL
)
SELECT *,
       CASE WHEN abs(line_count - usual_lines)
                 > greatest(usual_lines * 0.75, 5 * sqrt(usual_lines + 1))
            THEN if(line_count < usual_lines, 'too_low', 'too_high')
            WHEN usual_lines > 5 * sqrt(usual_lines + 1) THEN 'pass'
            ELSE 'not_judged' END AS status
FROM compared
