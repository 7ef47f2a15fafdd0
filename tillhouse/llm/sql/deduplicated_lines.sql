WITH lines AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS place,
           regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
                 generate_subscripts(string_split(text, chr(10)), 1) AS line_no
          FROM documents)
),
variants AS (
    SELECT place, md5(array_to_string(words, ' ')) AS variant FROM lines WHERE len(words) > 0
    UNION ALL
    SELECT place, unnest(list_transform(range(len(words) + 1 - deleted), lambda gap: md5(concat(
               array_to_string(words[1:gap], ' '), chr(10),
               array_to_string(words[gap + 1 + deleted:], ' ')))))
    FROM (SELECT *, unnest([0, 1]) AS deleted FROM lines WHERE len(words) >= 8)
),
repeats AS (
    SELECT DISTINCT place, TRUE AS removed
    FROM variants
    QUALIFY place > min(place) OVER (PARTITION BY variant)
)
SELECT doc_id,
       CASE WHEN count(line) > 0 THEN
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NULL), '')
       END AS text,
       count(line) AS n_lines, count(removed) AS n_removed
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN repeats USING (place)
GROUP BY doc_id
