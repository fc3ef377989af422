, month_counts AS (
    SELECT CAST(date_trunc('month', scanned_date) AS DATE) AS month_start, name,
           count(DISTINCT receipt_id) AS receipt_count
    FROM item_brand_lines WHERE scanned_date IS NOT NULL
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY month_start ORDER BY receipt_count DESC) AS INTEGER) AS brand_rank,
           row_number() OVER (PARTITION BY month_start ORDER BY receipt_count DESC, name ASC NULLS LAST) AS pick
    FROM month_counts
)
SELECT strftime(t.month_start, '%Y-%m') AS month, t.name, t.receipt_count, t.brand_rank,
       p.receipt_count AS prev_receipt_count, p.brand_rank AS prev_brand_rank
FROM ranked t LEFT JOIN ranked p
  ON p.month_start = CAST(t.month_start - INTERVAL 1 MONTH AS DATE) AND p.name IS NOT DISTINCT FROM t.name
WHERE t.pick <= 5
ORDER BY month, t.receipt_count DESC, t.name ASC NULLS LAST
