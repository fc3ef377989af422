SELECT 'users' AS collection, line_id, export_file, line_no, parse_status FROM user_lines
UNION ALL SELECT 'brands', line_id, export_file, line_no, parse_status FROM brand_lines
UNION ALL SELECT 'receipts', line_id, export_file, line_no, parse_status FROM receipt_lines
