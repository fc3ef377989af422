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
SELECT receipt_id, user_id, points_awarded_date, points_earned,
       sum(points_earned) OVER (PARTITION BY user_id ORDER BY points_awarded_date, receipt_id) AS running_points
FROM ranked
WHERE rn = 1 AND user_id IS NOT NULL AND points_awarded_date IS NOT NULL
