, checked AS (
    SELECT 'users' AS collection, * FROM user_checked
    UNION ALL SELECT 'brands', * FROM brand_checked
    UNION ALL SELECT 'receipts', * FROM receipt_checked
)
SELECT collection, line_id, export_file, line_no,
       CASE WHEN parse_status <> 'ok' THEN 'malformed' ELSE 'invalid' END AS reason,
       CASE parse_status WHEN 'blank' THEN 'blank line' WHEN 'not_object' THEN 'JSON value is not an object'
                         WHEN 'malformed' THEN 'not valid JSON' ELSE invalid_detail END AS detail,
       body
FROM checked
WHERE parse_status <> 'ok' OR invalid_detail <> ''
