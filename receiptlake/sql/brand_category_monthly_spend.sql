SELECT category, month,
       CAST(sum(spend) AS DOUBLE) AS total_spend, CAST(sum(units) AS BIGINT) AS units, count(*) AS receipt_count
FROM (
    SELECT receipt_id, b_category AS category, strftime(purchase_date, '%Y-%m') AS month,
           sum(CAST(final_price AS DECIMAL(38,10)) * quantity_purchased) AS spend, sum(quantity_purchased) AS units
    FROM (
        SELECT r.receipt_id, r.purchase_date, i.final_price, i.quantity_purchased, b.category AS b_category
        FROM receipts r JOIN items i ON r.receipt_id = i.receipt_id JOIN brands b ON i.barcode = b.barcode
    )
    GROUP BY receipt_id, b_category, strftime(purchase_date, '%Y-%m')
)
GROUP BY category, month
