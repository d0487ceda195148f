SELECT attempts.*, capture_id, fetched_at, http_status, sha256(html) AS html_sha256
FROM (
    SELECT search_id, crawl_date, kind, url, page_no, count(DISTINCT capture_id) AS n_attempts
    FROM captures GROUP BY ALL
) attempts
LEFT JOIN {{counting_captures}} USING (search_id, crawl_date, kind, url, page_no)
