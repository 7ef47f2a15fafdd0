-- Every data line of the CSV exports with its fields, its fault if any, and its file's bad lines.
WITH layouts(source_table, kinds) AS (
    -- Each field's type, or its width if it is text.
    VALUES
        ('crm_cust_info', ['bigint', '35', '100', '100', '120', '20', '10', 'timestamp']),
        ('crm_prd_info', ['bigint', '35', '150', '50', '50', 'money', 'money', 'date', 'date']),
        ('crm_sales_details', ['bigint', '35', 'bigint', '35', 'int', 'money',
                               'timestamp', 'timestamp', 'timestamp', '20', '20']),
        ('erp_cust_info', ['35', 'date']),
        ('erp_locations', ['35', '150', '50', '10', '10', '50'])
),
lines AS (
    SELECT source_table, file_name, line_no, kinds,
           regexp_replace(raw_line, '\r$', '') AS line_text,
           [nullif(field, '') FOR field IN string_split(line_text, ',')] AS f
    FROM export_lines JOIN layouts USING (source_table)
    WHERE line_no > 1
),
fields AS (
    SELECT source_table, file_name, line_no, unnest(kinds) AS kind, unnest(f) AS v FROM lines
),
faults AS (
    SELECT source_table, file_name, line_no,
           bool_or(NOT CASE kind
               WHEN 'bigint' THEN regexp_full_match(v, '-?\d+')
                   AND TRY_CAST(v AS BIGINT) IS NOT NULL
               WHEN 'int' THEN regexp_full_match(v, '-?\d+') AND TRY_CAST(v AS INT) IS NOT NULL
               WHEN 'money' THEN regexp_full_match(v, '-?\d{1,8}(\.\d{1,2})?')
               WHEN 'date' THEN regexp_full_match(v, '\d{4}-\d\d-\d\d')
                   AND coalesce(year(TRY_CAST(v AS DATE)), 0) > 0
               WHEN 'timestamp'
                   THEN regexp_full_match(v, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                   AND coalesce(year(TRY_CAST(v[:10] AS DATE)), 0) > 0
           END) AS bad_value,
           bool_or(length(v) > TRY_CAST(kind AS INT)) AS too_long
    FROM fields
    WHERE v IS NOT NULL
    GROUP BY ALL
),
judged AS (
    SELECT source_table, file_name, line_text, f,
           CASE WHEN len(f) <> len(kinds) THEN 'field_count'
                WHEN bad_value THEN 'bad_value'
                WHEN too_long THEN 'too_long' END AS reason
    FROM lines LEFT JOIN faults USING (source_table, file_name, line_no)
)
SELECT *,
       reason IS NULL AND count(reason) OVER (PARTITION BY source_table, file_name) <= 10 AS loaded
FROM judged
