SELECT ord_id, prd_key, qty, unit_price,
       (qty::DECIMAL(20, 0) * unit_price)::DECIMAL(38, 2) AS line_amount,
       qty IS NULL OR qty <= 0 AS bad_qty, unit_price IS NULL OR unit_price < 0 AS bad_price,
       coalesce(abs(line_amount) > 99999999.99, false) AS amount_overflow
FROM crm_sales_details
WHERE bad_qty OR bad_price OR amount_overflow
