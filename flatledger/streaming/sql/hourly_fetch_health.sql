SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, kind,
       count(*) AS n_captures,
       count(*) FILTER (http_status = 200) AS n_ok,
       count(*) FILTER (http_status IN (403, 429)) AS n_refused,
       count(*) FILTER (html IS NULL) AS n_no_answer,
       count(*) FILTER (epoch_us(stored_at) - epoch_us(fetched_at) > 600000000) AS n_late,
       coalesce(sum(strlen(html)), 0)::BIGINT AS html_bytes
FROM (SELECT DISTINCT * FROM captures)
GROUP BY ALL
