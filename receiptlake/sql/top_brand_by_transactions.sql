SELECT l.name, count(DISTINCT l.receipt_id) AS txn_count
FROM users u JOIN item_brand_lines l ON u.user_id = l.user_id
GROUP BY l.name
ORDER BY txn_count DESC, l.name ASC NULLS LAST
LIMIT 1
