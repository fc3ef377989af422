SELECT l.name, CAST(sum(CAST(l.final_price AS DECIMAL(38,10)) * l.quantity_purchased) AS DOUBLE) AS total_spend
FROM users u JOIN item_brand_lines l ON u.user_id = l.user_id
WHERE u.created_date BETWEEN CAST((SELECT max(scanned_date) FROM receipts) - INTERVAL 6 MONTH AS DATE)
                         AND (SELECT max(scanned_date) FROM receipts)
GROUP BY l.name
ORDER BY total_spend DESC, l.name ASC NULLS LAST
LIMIT 1
