WITH files AS (
    SELECT search_id, string_split_regex(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS lines
    FROM recipient_files WHERE content <> ''
)
SELECT search_id, generate_subscripts(lines, 1)::INTEGER AS line_no, trim(unnest(lines), {{white_space}}) AS recipient
FROM files
