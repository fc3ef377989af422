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
fields AS (
    SELECT * FROM (VALUES
        ('users', '_id'),
        ('users', 'state'),
        ('users', 'createdDate'),
        ('users', 'lastLogin'),
        ('users', 'role'),
        ('users', 'active'),
        ('brands', '_id'),
        ('brands', 'barcode'),
        ('brands', 'brandCode'),
        ('brands', 'category'),
        ('brands', 'categoryCode'),
        ('brands', 'cpg'),
        ('brands', 'topBrand'),
        ('brands', 'name'),
        ('receipts', '_id'),
        ('receipts', 'userId'),
        ('receipts', 'bonusPointsEarned'),
        ('receipts', 'bonusPointsEarnedReason'),
        ('receipts', 'createDate'),
        ('receipts', 'dateScanned'),
        ('receipts', 'finishedDate'),
        ('receipts', 'modifyDate'),
        ('receipts', 'pointsAwardedDate'),
        ('receipts', 'pointsEarned'),
        ('receipts', 'purchaseDate'),
        ('receipts', 'purchasedItemCount'),
        ('receipts', 'rewardsReceiptItemList'),
        ('receipts', 'rewardsReceiptStatus'),
        ('receipts', 'totalSpent'),
        ('items', 'barcode'),
        ('items', 'description'),
        ('items', 'itemPrice'),
        ('items', 'finalPrice'),
        ('items', 'quantityPurchased')
    ) AS t(collection, field)
)
SELECT f.collection, f.field,
       count(d.body) AS object_count,
       count(d.body) FILTER (WHERE json_type(d.body, '$."' || f.field || '"') IS NULL) AS absent_count,
       count(d.body) FILTER (WHERE json_type(d.body, '$."' || f.field || '"') = 'NULL') AS null_count
FROM fields f LEFT JOIN docs d ON d.collection = f.collection
GROUP BY f.collection, f.field
