, stated AS (
    SELECT u.user_id, upper(trim(u.state, ' ')) AS state, e.exported_at::DATE AS day, u.export_file, u.line_no
    FROM user_rows u JOIN user_exports e USING (line_id)
    WHERE u.user_id IS NOT NULL AND trim(u.state, ' ') <> ''
),
scans AS (
    SELECT r.receipt_id, r.user_id, r.scanned_date, r.total_spent,
           coalesce((SELECT s.state FROM stated s WHERE s.user_id = r.user_id AND (r.scanned_date IS NULL OR s.day <= r.scanned_date)
                     ORDER BY s.export_file DESC, s.line_no DESC LIMIT 1),
                    (SELECT s.state FROM stated s WHERE s.user_id = r.user_id ORDER BY s.export_file, s.line_no LIMIT 1)) AS state
    FROM receipts r
)
SELECT strftime(scanned_date, '%Y-%m') AS month, state, count(*), count(DISTINCT user_id), sum(total_spent)
FROM scans
GROUP BY 1, 2
