SELECT brand_name, month, receipt_count, CAST(brand_rank AS INTEGER) AS brand_rank FROM (
    SELECT name AS brand_name, strftime(purchase_date, '%Y-%m') AS month,
           count(DISTINCT receipt_id) AS receipt_count,
           rank() OVER (PARTITION BY strftime(purchase_date, '%Y-%m') ORDER BY count(DISTINCT receipt_id) DESC) AS brand_rank
    FROM item_brand_lines
    GROUP BY name, strftime(purchase_date, '%Y-%m')
)
WHERE brand_rank <= 10
ORDER BY month ASC NULLS FIRST, brand_rank, brand_name ASC NULLS LAST
