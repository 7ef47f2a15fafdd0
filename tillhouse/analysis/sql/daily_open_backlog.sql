WITH stays AS (
    SELECT nullif(upper(trim(channel, ' ')), '') AS order_channel, order_date::DATE AS opened,
           if(ship_date < order_date, order_date, ship_date)::DATE AS closed, count(*) AS lines,
           coalesce(sum(qty::DECIMAL(20, 0) * unit_price), 0) AS sales
    FROM crm_sales_details
    WHERE order_date IS NOT NULL AND upper(trim(status, ' ')) IS DISTINCT FROM 'CANCELLED'
    GROUP BY ALL
),
days AS (SELECT DISTINCT order_channel, unnest([opened, closed]) AS day FROM stays)
SELECT days.order_channel, day AS calendar_date,
       sum(if(opened = day, lines, 0))::BIGINT AS ordered_lines,
       sum(if(closed = day, lines, 0))::BIGINT AS shipped_lines,
       sum(if(closed <= day, 0, lines))::BIGINT AS open_lines,
       sum(if(closed <= day, 0, sales)) AS open_sales
FROM days
JOIN stays ON days.order_channel IS NOT DISTINCT FROM stays.order_channel AND opened <= day
GROUP BY ALL
