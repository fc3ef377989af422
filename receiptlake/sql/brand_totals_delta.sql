, versions AS (
    SELECT *,
           CASE WHEN json_type(body, '$."modifyDate"."$date"') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
                 AND TRY_CAST(json_extract_string(body, '$."modifyDate"."$date"') AS DOUBLE) <> 0
                THEN TRY_CAST(json_extract_string(body, '$."modifyDate"."$date"') AS DOUBLE) END AS modify_ms
    FROM receipt_rows
    WHERE receipt_id IS NOT NULL
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY receipt_id
                              ORDER BY modify_ms DESC NULLS LAST, export_file DESC, line_no DESC) AS rn,
           count(*) OVER (PARTITION BY receipt_id) AS versions
    FROM versions
)
SELECT b.name, rtrim(upper(r.status), ' ') AS status, count(DISTINCT r.receipt_id), sum(i.quantity_purchased), sum(i.final_price * i.quantity_purchased)
FROM ranked r
JOIN item_rows i ON i.line_id = r.line_id
JOIN brands b ON b.barcode = i.barcode
WHERE r.rn = 1
GROUP BY 1, 2
