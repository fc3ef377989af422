, month_counts AS (
    SELECT CAST(date_trunc('month', scanned_date) AS DATE) AS month_start, name,
           count(DISTINCT receipt_id) AS receipt_count
    FROM item_brand_lines WHERE scanned_date IS NOT NULL
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY month_start ORDER BY receipt_count DESC) AS INTEGER) AS brand_rank
    FROM month_counts
),
this_month AS (
    SELECT CAST(date_trunc('month', max(scanned_date)) AS DATE) AS m FROM receipts
),
top AS (
    SELECT r.* FROM ranked r, this_month t WHERE r.month_start = t.m
    ORDER BY receipt_count DESC, name ASC NULLS LAST LIMIT 5
)
SELECT top.name, top.receipt_count, top.brand_rank,
       p.receipt_count AS prev_receipt_count, p.brand_rank AS prev_brand_rank
FROM top LEFT JOIN ranked p
  ON p.month_start = CAST(top.month_start - INTERVAL 1 MONTH AS DATE) AND p.name IS NOT DISTINCT FROM top.name
ORDER BY top.receipt_count DESC, top.name ASC NULLS LAST
