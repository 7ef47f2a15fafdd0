SELECT source_table, file_name, count(*) FILTER (reason IS NULL) AS rows_loaded,
       count(*) FILTER (reason = 'field_count') AS field_count_lines,
       count(*) FILTER (reason = 'bad_value') AS bad_value_lines,
       count(*) FILTER (reason = 'too_long') AS too_long_lines
FROM checked_export_lines
GROUP BY ALL
