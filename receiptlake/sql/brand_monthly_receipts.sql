SELECT name AS brand_name, strftime(purchase_date, '%Y-%m') AS month, count(DISTINCT receipt_id) AS receipt_count
FROM item_brand_lines
GROUP BY 1, 2
