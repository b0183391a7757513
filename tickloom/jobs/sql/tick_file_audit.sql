WITH messages AS $file_messages,
lines AS (
    SELECT file_name, count(*) AS total, count(*) FILTER (NOT is_object) AS broken, count(*) FILTER ($is_valid) AS good
    FROM $typed_messages
    GROUP BY file_name
)
SELECT
    file_name,
    coalesce(total, 0) AS message_lines,
    coalesce(broken, 0) AS broken_lines,
    coalesce(good, 0) AS valid_ticks,
    body <> '' AND NOT ends_with(body, chr(10)) AS cut_off,
    CASE WHEN body <> ''
         THEN nullif(first(file_name) OVER (PARTITION BY body ORDER BY modified_time, file_name), file_name)
    END AS copy_of
FROM tick_files
LEFT JOIN lines USING (file_name)
