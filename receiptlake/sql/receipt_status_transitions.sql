, versions AS (
    SELECT receipt_id, modify_date, rtrim(upper(status), ' ') AS status,
           TRY_CAST(json_extract_string(body, '$."modifyDate"."$date"') AS DOUBLE) AS ms,
           row_number() OVER (PARTITION BY receipt_id
                              ORDER BY TRY_CAST(json_extract_string(body, '$."modifyDate"."$date"') AS DOUBLE), export_file, line_no) AS place
    FROM receipt_rows
    WHERE receipt_id IS NOT NULL AND modify_date IS NOT NULL
),
starts AS (
    SELECT * FROM versions WHERE status IN ('SUBMITTED', 'PENDING')
    QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY place) = 1
),
waits AS (
    SELECT strftime(s.modify_date, '%Y-%m') AS month, s.status AS from_status, e.status AS to_status, (e.ms - s.ms) / 3600000 AS hours
    FROM starts s
    LEFT JOIN versions e ON e.receipt_id = s.receipt_id AND e.place > s.place
                        AND e.status IN ('FINISHED', 'ACCEPTED', 'REJECTED', 'FLAGGED')
    QUALIFY row_number() OVER (PARTITION BY s.receipt_id ORDER BY e.place) = 1
)
SELECT month, from_status, to_status, count(*) AS receipt_count,
       avg(hours) AS avg_hours, median(hours) AS median_hours, max(hours) AS max_hours
FROM waits
GROUP BY ALL
