, copies AS (
    SELECT 'users' AS collection, user_id AS id, line_id, export_file, line_no,
           CAST(ROW(user_id, state, created_date, last_login, role, active) AS VARCHAR) AS version
    FROM user_rows
    UNION ALL
    SELECT 'brands', brand_id, line_id, export_file, line_no,
           CAST(ROW(brand_id, barcode, brand_code, category, category_code, cpg_id, top_brand, name) AS VARCHAR)
    FROM brand_rows
    UNION ALL
    SELECT 'receipts', receipt_id, line_id, export_file, line_no,
           CAST(ROW(receipt_id, user_id, bonus_points_earned, bonus_reason, create_date, scanned_date, finished_date,
                    modify_date, points_awarded_date, points_earned, purchase_date, item_count, status, total_spent) AS VARCHAR)
    FROM receipt_rows
)
SELECT collection, id, count(*) AS line_count, count(DISTINCT version) AS version_count,
       first(line_id ORDER BY export_file, line_no) AS first_line_id
FROM copies
WHERE id IS NOT NULL
GROUP BY collection, id
HAVING count(*) >= 2
