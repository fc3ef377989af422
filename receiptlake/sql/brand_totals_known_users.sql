SELECT l.name,
       CAST(sum(CAST(l.final_price AS DECIMAL(38,10)) * l.quantity_purchased) AS DOUBLE) AS total_spend,
       count(DISTINCT l.receipt_id) AS txn_count
FROM users u JOIN item_brand_lines l ON u.user_id = l.user_id
GROUP BY l.name
