, units AS (
    SELECT receipt_id, sum(quantity_purchased) AS item_units FROM items GROUP BY receipt_id
),
per_user AS (
    SELECT r.user_id, count(*) AS receipt_count, sum(CAST(r.total_spent AS DECIMAL(38,10))) AS spent,
           sum(u.item_units) AS units, min(r.scanned_date) AS first_scanned, max(r.scanned_date) AS last_scanned
    FROM receipts r LEFT JOIN units u ON r.receipt_id = u.receipt_id
    WHERE r.user_id IS NOT NULL
    GROUP BY r.user_id
)
SELECT u.user_id, coalesce(p.receipt_count, 0) AS receipt_count,
       coalesce(CAST(p.spent AS DOUBLE), 0.0) AS total_spent,
       CAST(coalesce(p.units, 0) AS BIGINT) AS item_units, p.first_scanned, p.last_scanned
FROM users u LEFT JOIN per_user p ON u.user_id = p.user_id
