WITH RECURSIVE records AS (
    SELECT cust_key, lower(trim(email, ' ')) AS email,
           regexp_replace(phone, '[^0-9]', '', 'g') AS phone
    FROM standard_customer_records
    WHERE NOT from_delta
),
contacts AS (
    SELECT cust_key, email AS contact FROM records WHERE contains(email, '@')
    UNION
    SELECT cust_key, phone FROM records WHERE length(phone) >= 7
),
links AS (
    SELECT DISTINCT one.cust_key AS here, other.cust_key AS there
    FROM contacts AS one JOIN contacts AS other USING (contact)
),
reach(cust_key, reached) AS (
    SELECT cust_key, cust_key FROM records
    UNION
    SELECT cust_key, there FROM reach JOIN links ON here = reached
)
SELECT cust_key, min(reached) AS cluster_key, count(*) AS cluster_size FROM reach GROUP BY cust_key
