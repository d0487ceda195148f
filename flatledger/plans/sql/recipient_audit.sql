SELECT *,
       CASE WHEN recipient = '' THEN 'blank'
            WHEN NOT regexp_full_match(recipient, '[^@]+@[^@]+')
                 OR translate(recipient, {{white_space}}, '') <> recipient THEN 'malformed'
            WHEN line_no > min(line_no) OVER (PARTITION BY search_id, lower(recipient)) THEN 'repeated'
            ELSE 'ok' END AS status
FROM {{recipient_lines}}
