SELECT strftime(scanned_date, '%Y-%m') AS scan_month, rtrim(upper(status)) AS status_key,
       count(*) AS receipt_count, count(points_awarded_date) AS awarded_count,
       avg(date_diff('day', scanned_date, points_awarded_date)) AS avg_days_to_award,
       max(date_diff('day', scanned_date, points_awarded_date)) AS max_days_to_award
FROM receipts
WHERE scanned_date IS NOT NULL
GROUP BY 1, 2
