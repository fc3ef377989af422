, units AS (
    SELECT receipt_id, sum(quantity_purchased) AS item_units, count(*) AS item_rows FROM items GROUP BY receipt_id
)
SELECT r.receipt_id, r.item_count, CAST(coalesce(u.item_units, 0) AS BIGINT) AS item_units,
       CAST(coalesce(u.item_rows, 0) AS BIGINT) AS item_rows
FROM receipts r LEFT JOIN units u ON r.receipt_id = u.receipt_id
WHERE r.item_count <> coalesce(u.item_units, 0)
