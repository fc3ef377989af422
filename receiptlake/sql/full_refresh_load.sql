SELECT 'users' AS table_name, count(*) AS row_count FROM users
UNION ALL SELECT 'brands', count(*) FROM brands
UNION ALL SELECT 'receipts', count(*) FROM receipts
UNION ALL SELECT 'items', count(*) FROM items
