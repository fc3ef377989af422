, first_items AS (
    SELECT i.* FROM item_rows i JOIN first_receipts f ON i.line_id = f.line_id
)
SELECT 'users' AS table_name,
       (SELECT count(*) FROM user_lines) AS input_count,
       (SELECT count(*) FROM user_checked WHERE NOT (parse_status = 'ok' AND invalid_detail = '')) AS rejected,
       (SELECT count(*) FROM user_rows) - (SELECT count(*) FROM first_users) AS duplicates,
       (SELECT count(*) FROM first_users) - (SELECT count(*) FROM users) AS quarantined,
       (SELECT count(*) FROM users) AS loaded
UNION ALL
SELECT 'brands',
       (SELECT count(*) FROM brand_lines),
       (SELECT count(*) FROM brand_checked WHERE NOT (parse_status = 'ok' AND invalid_detail = '')),
       (SELECT count(*) FROM brand_rows) - (SELECT count(*) FROM first_brands),
       (SELECT count(*) FROM first_brands) - (SELECT count(*) FROM brands),
       (SELECT count(*) FROM brands)
UNION ALL
SELECT 'receipts',
       (SELECT count(*) FROM receipt_lines),
       (SELECT count(*) FROM receipt_checked WHERE NOT (parse_status = 'ok' AND invalid_detail = '')),
       (SELECT count(*) FROM receipt_rows) - (SELECT count(*) FROM first_receipts),
       (SELECT count(*) FROM first_receipts) - (SELECT count(*) FROM receipts),
       (SELECT count(*) FROM receipts)
UNION ALL
SELECT 'items',
       (SELECT count(*) FROM element_rows),
       (SELECT count(*) FROM dropped_rows),
       (SELECT count(*) FROM item_rows) - (SELECT count(*) FROM first_items),
       (SELECT count(*) FROM first_items) - (SELECT count(*) FROM items),
       (SELECT count(*) FROM items)
