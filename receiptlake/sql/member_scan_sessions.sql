, days AS (
    SELECT user_id, scanned_date AS day, count(*) AS n, sum(total_spent) AS spent
    FROM receipts WHERE user_id IS NOT NULL AND scanned_date IS NOT NULL GROUP BY ALL
),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY user_id ORDER BY day) AS away FROM days),
periods AS (
    SELECT *, count(*) FILTER (away IS NULL OR away > 30) OVER (PARTITION BY user_id ORDER BY day) AS period FROM gaps
)
SELECT user_id, min(day), max(day), count(*), sum(n), sum(spent), nullif(arg_min(coalesce(away, -1), day), -1) FROM periods GROUP BY user_id, period
