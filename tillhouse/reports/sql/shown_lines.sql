-- The lines that the dashboard shows.
SELECT * FROM valued_lines WHERE order_year IS NULL OR order_year <> 2020
