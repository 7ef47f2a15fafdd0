SELECT source_table, file_name, line_text, reason
FROM checked_export_lines
WHERE reason IS NOT NULL
