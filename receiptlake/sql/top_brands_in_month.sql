SELECT name, count(DISTINCT receipt_id) AS receipt_count
FROM item_brand_lines
WHERE date_trunc('month', scanned_date) = (SELECT date_trunc('month', max(scanned_date)) FROM receipts)
GROUP BY name
ORDER BY receipt_count DESC, name ASC NULLS LAST
LIMIT 5
