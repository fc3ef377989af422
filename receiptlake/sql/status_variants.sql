SELECT status, rtrim(upper(status)) AS status_key, count(*) AS receipt_count
FROM receipts GROUP BY status
