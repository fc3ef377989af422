SELECT name FROM (
    SELECT name, count(DISTINCT receipt_id) AS receipt_count
    FROM item_brand_lines
    GROUP BY name
    ORDER BY receipt_count DESC, name ASC NULLS LAST
    LIMIT 5
)
