, ok_docs AS (
    SELECT 'users' AS collection, body FROM user_lines WHERE parse_status = 'ok'
    UNION ALL SELECT 'brands', body FROM brand_lines WHERE parse_status = 'ok'
    UNION ALL SELECT 'receipts', body FROM receipt_lines WHERE parse_status = 'ok'
),
item_docs AS (
    SELECT 'items' AS collection,
           CAST(json_extract(r.body, '$.rewardsReceiptItemList[' || p.pos || ']') AS VARCHAR) AS body
    FROM receipt_lines r,
         LATERAL (SELECT unnest(range(CAST(json_array_length(r.body, '$.rewardsReceiptItemList') AS BIGINT))) AS pos) p
    WHERE r.parse_status = 'ok' AND json_type(r.body, '$.rewardsReceiptItemList') = 'ARRAY'
),
docs AS (
    SELECT * FROM ok_docs
    UNION ALL SELECT * FROM item_docs WHERE json_type(body) = 'OBJECT'
),
entries AS (
    SELECT collection, body, unnest(json_keys(body)) AS field FROM docs
)
SELECT collection, field,
       CASE json_type(body, '$."' || field || '"')
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(*) AS row_count
FROM entries
GROUP BY 1, 2, 3
