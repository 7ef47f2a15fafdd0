-- Walks through each customer's days with a product, keeping the units held, never fewer than 0.
WITH RECURSIVE days AS (
    SELECT cust_id, upper(trim(prd_key, ' ')) AS product, order_date::DATE AS day,
           sum(qty) AS units, -sum(qty) FILTER (qty < 0) AS returned,
           row_number() OVER (PARTITION BY cust_id, product ORDER BY day) AS day_no
    FROM crm_sales_details
    WHERE cust_id IS NOT NULL AND product <> '' AND day IS NOT NULL AND qty IS NOT NULL
    GROUP BY cust_id, product, day
),
walk AS (
    SELECT *, units AS left_over FROM days WHERE day_no = 1
    UNION ALL
    SELECT days.*, greatest(walk.left_over, 0) + days.units
    FROM walk JOIN days
        ON days.cust_id = walk.cust_id AND days.product = walk.product
        AND days.day_no = walk.day_no + 1
)
SELECT cust_id, product AS prd_key, day AS return_date, returned::BIGINT AS returned_units,
       (-left_over)::BIGINT AS unbacked_units
FROM walk
WHERE left_over < 0
