SELECT line_id, receipt_id, user_id, bonus_points_earned, bonus_reason, create_date, scanned_date, finished_date,
       modify_date, points_awarded_date, points_earned, purchase_date, item_count, status, total_spent
FROM receipt_rows
