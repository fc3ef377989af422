, all_lines AS (
    SELECT 'users' AS collection, export_file, line_no, exported_at, parse_status, invalid_detail FROM user_checked
    UNION ALL SELECT 'brands', export_file, line_no, exported_at, parse_status, invalid_detail FROM brand_checked
    UNION ALL SELECT 'receipts', export_file, line_no, exported_at, parse_status, invalid_detail FROM receipt_checked
)
SELECT collection, export_file, CAST(min(exported_at) AS TIMESTAMP) AS exported_at,
       count(*) AS line_count,
       count(*) FILTER (WHERE parse_status = 'ok' AND invalid_detail = '') AS ok_count,
       count(*) FILTER (WHERE parse_status <> 'ok') AS malformed_count,
       count(*) FILTER (WHERE parse_status = 'ok' AND invalid_detail <> '') AS invalid_count,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM all_lines
GROUP BY collection, export_file
