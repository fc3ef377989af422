, exported AS (
    SELECT date_trunc('month', make_timestamp(epoch_us(exported_at))) AS month, line_id FROM receipt_exports
),
closes AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS close FROM exported
),
versions AS (
    SELECT r.*, e.month,
           CASE WHEN json_type(body, '$."modifyDate"."$date"') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
                 AND TRY_CAST(json_extract_string(body, '$."modifyDate"."$date"') AS DOUBLE) <> 0
                THEN TRY_CAST(json_extract_string(body, '$."modifyDate"."$date"') AS DOUBLE) END AS modify_ms
    FROM receipt_rows r JOIN exported e USING (line_id)
    WHERE receipt_id IS NOT NULL
),
known AS (
    SELECT v.*, c.close,
           row_number() OVER (PARTITION BY c.close, receipt_id ORDER BY modify_ms DESC NULLS LAST, export_file DESC, line_no DESC) AS rn
    FROM versions v JOIN closes c ON v.month <= c.close
)
SELECT strftime(scanned_date, '%Y-%m'), strftime(close, '%Y-%m'), count(*), sum(total_spent),
       count(*) FILTER (WHERE rtrim(upper(status)) IN ('SUBMITTED', 'PENDING'))
FROM known
WHERE rn = 1
GROUP BY 1, 2
