WITH cells AS (
    SELECT order_year, age_group, if(grouping(gender) = 1, 'All', coalesce(gender, 'None')) AS cell,
           sum(sales) / count(DISTINCT a_customer) AS v
    FROM shown_lines
    GROUP BY order_year, age_group, ROLLUP (gender)
)
SELECT order_year, age_group, max(v) FILTER (cell = 'Female') AS female,
       max(v) FILTER (cell = 'Male') AS male, max(v) FILTER (cell = 'Unknown') AS unknown_gender,
       max(v) FILTER (cell = 'None') AS no_customer, max(v) FILTER (cell = 'All') AS all_genders
FROM cells
GROUP BY ALL
