, members AS (
    SELECT user_id, strftime(created_date, '%Y-%m') AS signup_month
    FROM users WHERE user_id IS NOT NULL AND created_date IS NOT NULL
),
active AS (
    SELECT DISTINCT user_id, strftime(scanned_date, '%Y-%m') AS active_month
    FROM receipts WHERE user_id IS NOT NULL AND scanned_date IS NOT NULL
)
SELECT c.signup_month, a.active_month, c.cohort_size, coalesce(a.active_members, 0) AS active_members
FROM (SELECT signup_month, count(*) AS cohort_size FROM members GROUP BY signup_month) c
LEFT JOIN (
    SELECT m.signup_month, a.active_month, count(*) AS active_members
    FROM active a JOIN members m ON a.user_id = m.user_id
    WHERE a.active_month >= m.signup_month
    GROUP BY m.signup_month, a.active_month
) a ON a.signup_month = c.signup_month
