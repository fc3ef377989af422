SELECT rtrim(upper(r.status)) AS status, CAST(sum(i.quantity_purchased) AS BIGINT) AS total_items
FROM receipts r JOIN items i ON r.receipt_id = i.receipt_id
WHERE rtrim(upper(r.status)) IN ('ACCEPTED', 'REJECTED')
GROUP BY rtrim(upper(r.status))
