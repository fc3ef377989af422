SELECT receipt_id, count(*) AS issue_count
FROM items
WHERE barcode IS NULL OR rtrim(barcode) = '' OR final_price IS NULL OR quantity_purchased IS NULL
GROUP BY receipt_id
