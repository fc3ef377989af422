, units AS (
    SELECT receipt_id, sum(quantity_purchased) AS item_units FROM items GROUP BY receipt_id
)
SELECT rtrim(upper(r.status)) AS status_key,
       count(*) AS receipt_count,
       CAST(sum(CAST(r.total_spent AS DECIMAL(38,10))) AS DOUBLE) AS total_spend,
       CAST(sum(CAST(r.total_spent AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS avg_spend,
       CAST(coalesce(sum(u.item_units), 0) AS BIGINT) AS total_items
FROM receipts r LEFT JOIN units u ON r.receipt_id = u.receipt_id
GROUP BY 1
