-- Grows each frequent set by one greater key at a time, keeping the orders that hold all of it.
WITH RECURSIVE items AS (
    SELECT DISTINCT ord_id, upper(trim(prd_key, ' ')) AS item
    FROM crm_sales_details
    WHERE ord_id IS NOT NULL AND trim(prd_key, ' ') <> ''
),
singles AS (
    SELECT ord_id, item, count(*) OVER (PARTITION BY item) AS orders,
           count(DISTINCT ord_id) OVER () AS n
    FROM items
    QUALIFY orders >= 8 AND orders * 5000 >= n
),
grown(members, ord_id, order_count, n, expected) AS (
    SELECT [item], ord_id, orders, n, orders / n FROM singles
    UNION ALL
    SELECT list_append(members, item), ord_id, count(*) OVER (PARTITION BY members, item) AS shared,
           grown.n, expected * orders / grown.n
    FROM grown JOIN singles USING (ord_id)
    WHERE item > members[-1]
    QUALIFY shared >= 8 AND shared * 5000 >= grown.n
)
SELECT DISTINCT array_to_string(members, ',') AS bundle, len(members)::INT AS bundle_size,
       order_count, order_count / n AS support, order_count / n / expected AS lift
FROM grown
WHERE len(members) > 1
