-- Loaded tables derived from the raw export lines, in DuckDB SQL.
-- Views user_exports, brand_exports and receipt_exports hold the raw lines.
-- Note: DuckDB keeps the first value of a key given twice; the Spark loader keeps the last.
WITH
user_lines AS (
    SELECT line_id, export_file, line_no, exported_at, body,
           CASE WHEN regexp_full_match(body, '\s*') THEN 'blank'
                WHEN NOT json_valid(body) OR regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '', 'g'), '(NaN|Infinity)') THEN 'malformed'
                WHEN json_type(body) = 'OBJECT' THEN 'ok'
                ELSE 'not_object' END AS parse_status
    FROM user_exports
),
brand_lines AS (
    SELECT line_id, export_file, line_no, exported_at, body,
           CASE WHEN regexp_full_match(body, '\s*') THEN 'blank'
                WHEN NOT json_valid(body) OR regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '', 'g'), '(NaN|Infinity)') THEN 'malformed'
                WHEN json_type(body) = 'OBJECT' THEN 'ok'
                ELSE 'not_object' END AS parse_status
    FROM brand_exports
),
receipt_lines AS (
    SELECT line_id, export_file, line_no, exported_at, body,
           CASE WHEN regexp_full_match(body, '\s*') THEN 'blank'
                WHEN NOT json_valid(body) OR regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '', 'g'), '(NaN|Infinity)') THEN 'malformed'
                WHEN json_type(body) = 'OBJECT' THEN 'ok'
                ELSE 'not_object' END AS parse_status
    FROM receipt_exports
),
user_checked AS (
    SELECT *, CASE WHEN parse_status = 'ok' THEN concat_ws('; ', CASE WHEN (json_type(body, '$."_id"') IS NOT NULL AND json_type(body, '$."_id"') <> 'OBJECT') THEN '_id is null or not an object' END, CASE WHEN (json_type(body, '$."createdDate"') IS NOT NULL AND (json_type(body, '$."createdDate"') <> 'OBJECT' OR coalesce(json_type(body, '$."createdDate"."$date"') IN ('OBJECT','ARRAY'), false) OR (json_type(body, '$."createdDate"."$date"') = 'VARCHAR' AND json_extract_string(body, '$."createdDate"."$date"') <> ''))) THEN 'createdDate is null, not an object or has a bad $date' END, CASE WHEN (json_type(body, '$."lastLogin"') IS NOT NULL AND (json_type(body, '$."lastLogin"') <> 'OBJECT' OR coalesce(json_type(body, '$."lastLogin"."$date"') IN ('OBJECT','ARRAY'), false) OR (json_type(body, '$."lastLogin"."$date"') = 'VARCHAR' AND json_extract_string(body, '$."lastLogin"."$date"') <> ''))) THEN 'lastLogin is null, not an object or has a bad $date' END, CASE WHEN (json_type(body, '$."role"') IS NOT NULL AND json_type(body, '$."role"') <> 'VARCHAR') THEN 'role is null or not a string' END) END AS invalid_detail FROM user_lines
),
brand_checked AS (
    SELECT *, CASE WHEN parse_status = 'ok' THEN concat_ws('; ', CASE WHEN (json_type(body, '$."_id"') IS NOT NULL AND json_type(body, '$."_id"') <> 'OBJECT') THEN '_id is null or not an object' END, CASE WHEN (json_type(body, '$."cpg"') IS NOT NULL AND json_type(body, '$."cpg"') <> 'OBJECT') THEN 'cpg is null or not an object' END, CASE WHEN (json_type(body, '$."cpg"."$id"') IS NOT NULL AND json_type(body, '$."cpg"."$id"') <> 'OBJECT') THEN 'cpg.$id is null or not an object' END) END AS invalid_detail FROM brand_lines
),
receipt_checked AS (
    SELECT *, CASE WHEN parse_status = 'ok' THEN concat_ws('; ', CASE WHEN (json_type(body, '$."_id"') IS NULL OR json_type(body, '$."_id"') <> 'OBJECT' OR json_type(body, '$."_id"."$oid"') IS NULL) THEN '_id is absent, not an object or lacks $oid' END, CASE WHEN (json_type(body, '$."createDate"') IS NOT NULL AND (json_type(body, '$."createDate"') <> 'OBJECT' OR coalesce(json_type(body, '$."createDate"."$date"') IN ('OBJECT','ARRAY'), false) OR (json_type(body, '$."createDate"."$date"') = 'VARCHAR' AND json_extract_string(body, '$."createDate"."$date"') <> ''))) THEN 'createDate is null, not an object or has a bad $date' END, CASE WHEN (json_type(body, '$."dateScanned"') IS NOT NULL AND (json_type(body, '$."dateScanned"') <> 'OBJECT' OR coalesce(json_type(body, '$."dateScanned"."$date"') IN ('OBJECT','ARRAY'), false) OR (json_type(body, '$."dateScanned"."$date"') = 'VARCHAR' AND json_extract_string(body, '$."dateScanned"."$date"') <> ''))) THEN 'dateScanned is null, not an object or has a bad $date' END, CASE WHEN (json_type(body, '$."finishedDate"') IS NOT NULL AND (json_type(body, '$."finishedDate"') <> 'OBJECT' OR coalesce(json_type(body, '$."finishedDate"."$date"') IN ('OBJECT','ARRAY'), false) OR (json_type(body, '$."finishedDate"."$date"') = 'VARCHAR' AND json_extract_string(body, '$."finishedDate"."$date"') <> ''))) THEN 'finishedDate is null, not an object or has a bad $date' END, CASE WHEN (json_type(body, '$."modifyDate"') IS NOT NULL AND (json_type(body, '$."modifyDate"') <> 'OBJECT' OR coalesce(json_type(body, '$."modifyDate"."$date"') IN ('OBJECT','ARRAY'), false) OR (json_type(body, '$."modifyDate"."$date"') = 'VARCHAR' AND json_extract_string(body, '$."modifyDate"."$date"') <> ''))) THEN 'modifyDate is null, not an object or has a bad $date' END, CASE WHEN (json_type(body, '$."pointsAwardedDate"') IS NOT NULL AND (json_type(body, '$."pointsAwardedDate"') <> 'OBJECT' OR coalesce(json_type(body, '$."pointsAwardedDate"."$date"') IN ('OBJECT','ARRAY'), false) OR (json_type(body, '$."pointsAwardedDate"."$date"') = 'VARCHAR' AND json_extract_string(body, '$."pointsAwardedDate"."$date"') <> ''))) THEN 'pointsAwardedDate is null, not an object or has a bad $date' END, CASE WHEN (json_type(body, '$."purchaseDate"') IS NOT NULL AND (json_type(body, '$."purchaseDate"') <> 'OBJECT' OR coalesce(json_type(body, '$."purchaseDate"."$date"') IN ('OBJECT','ARRAY'), false) OR (json_type(body, '$."purchaseDate"."$date"') = 'VARCHAR' AND json_extract_string(body, '$."purchaseDate"."$date"') <> ''))) THEN 'purchaseDate is null, not an object or has a bad $date' END, CASE WHEN (json_type(body, '$."pointsEarned"') IS NOT NULL AND NOT coalesce(json_type(body, '$."pointsEarned"') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') OR (json_type(body, '$."pointsEarned"') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$."pointsEarned"'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')), false)) THEN 'pointsEarned is null or not a number' END, CASE WHEN (json_type(body, '$."totalSpent"') IS NOT NULL AND NOT coalesce(json_type(body, '$."totalSpent"') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') OR (json_type(body, '$."totalSpent"') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$."totalSpent"'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')), false)) THEN 'totalSpent is null or not a number' END) END AS invalid_detail FROM receipt_lines
),
user_rows AS (
    SELECT line_id, export_file, line_no, body,
           json_extract_string(body, '$."_id"."$oid"') AS user_id,
           json_extract_string(body, '$."state"') AS state,
           CASE WHEN json_type(body, '$."createdDate"."$date"') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND TRY_CAST(json_extract_string(body, '$."createdDate"."$date"') AS DOUBLE) <> 0 THEN DATE '1970-01-01' + CAST(floor(TRY_CAST(json_extract_string(body, '$."createdDate"."$date"') AS DOUBLE) / 86400000) AS INTEGER) END AS created_date,
           CASE WHEN json_type(body, '$."lastLogin"."$date"') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND TRY_CAST(json_extract_string(body, '$."lastLogin"."$date"') AS DOUBLE) <> 0 THEN DATE '1970-01-01' + CAST(floor(TRY_CAST(json_extract_string(body, '$."lastLogin"."$date"') AS DOUBLE) / 86400000) AS INTEGER) END AS last_login,
           CASE WHEN json_type(body, '$."role"') IS NULL THEN '' ELSE upper(json_extract_string(body, '$."role"')) END AS role,
           CASE WHEN json_type(body, '$."active"') IS NULL THEN false WHEN json_type(body, '$."active"') = 'BOOLEAN' THEN CAST(json_extract_string(body, '$."active"') AS BOOLEAN) END AS active
    FROM user_checked WHERE parse_status = 'ok' AND invalid_detail = ''
),
brand_rows AS (
    SELECT line_id, export_file, line_no, body,
           json_extract_string(body, '$."_id"."$oid"') AS brand_id,
           json_extract_string(body, '$."barcode"') AS barcode,
           json_extract_string(body, '$."brandCode"') AS brand_code,
           json_extract_string(body, '$."category"') AS category,
           json_extract_string(body, '$."categoryCode"') AS category_code,
           json_extract_string(body, '$."cpg"."$id"."$oid"') AS cpg_id,
           CASE WHEN json_type(body, '$."topBrand"') IS NULL THEN false WHEN json_type(body, '$."topBrand"') = 'BOOLEAN' THEN CAST(json_extract_string(body, '$."topBrand"') AS BOOLEAN) END AS top_brand,
           json_extract_string(body, '$."name"') AS name
    FROM brand_checked WHERE parse_status = 'ok' AND invalid_detail = ''
),
receipt_rows AS (
    SELECT line_id, export_file, line_no, body,
           json_extract_string(body, '$."_id"."$oid"') AS receipt_id,
           json_extract_string(body, '$."userId"') AS user_id,
           CASE WHEN json_type(body, '$."bonusPointsEarned"') IS NULL OR json_type(body, '$."bonusPointsEarned"') = 'NULL' THEN 0 WHEN json_type(body, '$."bonusPointsEarned"') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN TRY_CAST(trunc(CAST(json_extract_string(body, '$."bonusPointsEarned"') AS DOUBLE)) AS INTEGER) WHEN json_type(body, '$."bonusPointsEarned"') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(body, '$."bonusPointsEarned"')) AS INTEGER) END AS bonus_points_earned,
           json_extract_string(body, '$."bonusPointsEarnedReason"') AS bonus_reason,
           CASE WHEN json_type(body, '$."createDate"."$date"') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND TRY_CAST(json_extract_string(body, '$."createDate"."$date"') AS DOUBLE) <> 0 THEN DATE '1970-01-01' + CAST(floor(TRY_CAST(json_extract_string(body, '$."createDate"."$date"') AS DOUBLE) / 86400000) AS INTEGER) END AS create_date,
           CASE WHEN json_type(body, '$."dateScanned"."$date"') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND TRY_CAST(json_extract_string(body, '$."dateScanned"."$date"') AS DOUBLE) <> 0 THEN DATE '1970-01-01' + CAST(floor(TRY_CAST(json_extract_string(body, '$."dateScanned"."$date"') AS DOUBLE) / 86400000) AS INTEGER) END AS scanned_date,
           CASE WHEN json_type(body, '$."finishedDate"."$date"') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND TRY_CAST(json_extract_string(body, '$."finishedDate"."$date"') AS DOUBLE) <> 0 THEN DATE '1970-01-01' + CAST(floor(TRY_CAST(json_extract_string(body, '$."finishedDate"."$date"') AS DOUBLE) / 86400000) AS INTEGER) END AS finished_date,
           CASE WHEN json_type(body, '$."modifyDate"."$date"') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND TRY_CAST(json_extract_string(body, '$."modifyDate"."$date"') AS DOUBLE) <> 0 THEN DATE '1970-01-01' + CAST(floor(TRY_CAST(json_extract_string(body, '$."modifyDate"."$date"') AS DOUBLE) / 86400000) AS INTEGER) END AS modify_date,
           CASE WHEN json_type(body, '$."pointsAwardedDate"."$date"') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND TRY_CAST(json_extract_string(body, '$."pointsAwardedDate"."$date"') AS DOUBLE) <> 0 THEN DATE '1970-01-01' + CAST(floor(TRY_CAST(json_extract_string(body, '$."pointsAwardedDate"."$date"') AS DOUBLE) / 86400000) AS INTEGER) END AS points_awarded_date,
           CASE WHEN json_type(body, '$."pointsEarned"') IS NULL THEN 0.0 WHEN json_type(body, '$."pointsEarned"') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract_string(body, '$."pointsEarned"') AS DOUBLE) WHEN json_type(body, '$."pointsEarned"') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(body, '$."pointsEarned"')) AS DOUBLE) END AS points_earned,
           CASE WHEN json_type(body, '$."purchaseDate"."$date"') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND TRY_CAST(json_extract_string(body, '$."purchaseDate"."$date"') AS DOUBLE) <> 0 THEN DATE '1970-01-01' + CAST(floor(TRY_CAST(json_extract_string(body, '$."purchaseDate"."$date"') AS DOUBLE) / 86400000) AS INTEGER) END AS purchase_date,
           CASE WHEN json_type(body, '$."purchasedItemCount"') IS NULL OR json_type(body, '$."purchasedItemCount"') = 'NULL' THEN 0 WHEN json_type(body, '$."purchasedItemCount"') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN TRY_CAST(trunc(CAST(json_extract_string(body, '$."purchasedItemCount"') AS DOUBLE)) AS INTEGER) WHEN json_type(body, '$."purchasedItemCount"') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(body, '$."purchasedItemCount"')) AS INTEGER) END AS item_count,
           json_extract_string(body, '$."rewardsReceiptStatus"') AS status,
           CASE WHEN json_type(body, '$."totalSpent"') IS NULL THEN 0.0 WHEN json_type(body, '$."totalSpent"') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract_string(body, '$."totalSpent"') AS DOUBLE) WHEN json_type(body, '$."totalSpent"') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(body, '$."totalSpent"')) AS DOUBLE) END AS total_spent
    FROM receipt_checked WHERE parse_status = 'ok' AND invalid_detail = ''
),
element_rows AS (
    SELECT r.line_id, r.receipt_id, CAST(p.pos AS INTEGER) AS position,
           json_extract(r.body, '$.rewardsReceiptItemList[' || p.pos || ']') AS element
    FROM receipt_rows r,
         LATERAL (SELECT unnest(range(CAST(json_array_length(r.body, '$.rewardsReceiptItemList') AS BIGINT))) AS pos) p
    WHERE json_type(r.body, '$.rewardsReceiptItemList') = 'ARRAY'
),
element_checked AS (
    SELECT *,
           (coalesce(json_type(element) <> 'OBJECT', true)
            OR (json_type(element, '$."itemPrice"') IS NOT NULL AND NOT coalesce(json_type(element, '$."itemPrice"') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') OR (json_type(element, '$."itemPrice"') = 'VARCHAR' AND regexp_full_match(json_extract_string(element, '$."itemPrice"'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')), false)) OR (json_type(element, '$."finalPrice"') IS NOT NULL AND NOT coalesce(json_type(element, '$."finalPrice"') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') OR (json_type(element, '$."finalPrice"') = 'VARCHAR' AND regexp_full_match(json_extract_string(element, '$."finalPrice"'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')), false))
            OR (json_type(element, '$."quantityPurchased"') IS NOT NULL AND (CASE WHEN json_type(element, '$."quantityPurchased"') IS NULL THEN 1 WHEN json_type(element, '$."quantityPurchased"') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN TRY_CAST(trunc(CAST(json_extract_string(element, '$."quantityPurchased"') AS DOUBLE)) AS INTEGER) WHEN json_type(element, '$."quantityPurchased"') = 'VARCHAR' AND regexp_full_match(json_extract_string(element, '$."quantityPurchased"'), '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(json_extract_string(element, '$."quantityPurchased"')) AS INTEGER) END) IS NULL)) AS bad
    FROM element_rows
),
list_cuts AS (
    SELECT line_id, min(position) FILTER (WHERE bad) AS cut FROM element_checked GROUP BY line_id
),
item_rows AS (
    SELECT CAST(c.line_id AS VARCHAR) || '-' || CAST(c.position AS VARCHAR) AS item_id,
           c.line_id, c.position, c.receipt_id,
           json_extract_string(element, '$."barcode"') AS barcode,
           CASE WHEN json_type(element, '$."description"') IS NULL THEN '' ELSE json_extract_string(element, '$."description"') END AS description,
           CASE WHEN json_type(element, '$."itemPrice"') IS NULL THEN 0.0 WHEN json_type(element, '$."itemPrice"') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract_string(element, '$."itemPrice"') AS DOUBLE) WHEN json_type(element, '$."itemPrice"') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(element, '$."itemPrice"')) AS DOUBLE) END AS item_price,
           CASE WHEN json_type(element, '$."finalPrice"') IS NULL THEN 0.0 WHEN json_type(element, '$."finalPrice"') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract_string(element, '$."finalPrice"') AS DOUBLE) WHEN json_type(element, '$."finalPrice"') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(element, '$."finalPrice"')) AS DOUBLE) END AS final_price,
           CASE WHEN json_type(element, '$."quantityPurchased"') IS NULL THEN 1 WHEN json_type(element, '$."quantityPurchased"') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN TRY_CAST(trunc(CAST(json_extract_string(element, '$."quantityPurchased"') AS DOUBLE)) AS INTEGER) WHEN json_type(element, '$."quantityPurchased"') = 'VARCHAR' AND regexp_full_match(json_extract_string(element, '$."quantityPurchased"'), '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(json_extract_string(element, '$."quantityPurchased"')) AS INTEGER) END AS quantity_purchased
    FROM element_checked c JOIN list_cuts l ON c.line_id = l.line_id
    WHERE c.position < coalesce(l.cut, 2147483647)
),
dropped_rows AS (
    SELECT c.line_id, c.receipt_id, c.position, c.position = l.cut AS first_bad, CAST(c.element AS VARCHAR) AS element
    FROM element_checked c JOIN list_cuts l ON c.line_id = l.line_id
    WHERE c.position >= l.cut
),
first_users AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY export_file, line_no) AS rn FROM user_rows
    ) WHERE rn = 1
),
first_brands AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY brand_id ORDER BY export_file, line_no) AS rn FROM brand_rows
    ) WHERE rn = 1
),
first_receipts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY export_file, line_no) AS rn FROM receipt_rows
    ) WHERE rn = 1
),
users AS (
    SELECT user_id, state, created_date, last_login, role, active FROM first_users
    WHERE user_id IS NOT NULL AND length(user_id) <= 50 AND coalesce(length(state), 0) <= 10 AND coalesce(length(role), 0) <= 20
),
brands AS (
    SELECT brand_id, barcode, brand_code, category, category_code, cpg_id, top_brand, name FROM first_brands
    WHERE brand_id IS NOT NULL AND length(brand_id) <= 50 AND coalesce(length(barcode), 0) <= 100
      AND coalesce(length(brand_code), 0) <= 100 AND coalesce(length(category), 0) <= 100
      AND coalesce(length(category_code), 0) <= 100 AND coalesce(length(cpg_id), 0) <= 50
      AND coalesce(length(name), 0) <= 255
),
kept_receipt_lines AS (
    SELECT * FROM first_receipts
    WHERE receipt_id IS NOT NULL AND length(receipt_id) <= 50 AND coalesce(length(user_id), 0) <= 50
      AND coalesce(length(status), 0) <= 50
),
receipts AS (
    SELECT receipt_id, user_id, bonus_points_earned, bonus_reason, create_date, scanned_date, finished_date,
           modify_date, points_awarded_date, points_earned, purchase_date, item_count, status, total_spent
    FROM kept_receipt_lines
),
items AS (
    SELECT i.item_id, i.receipt_id, i.barcode, i.description, i.item_price, i.final_price, i.quantity_purchased
    FROM item_rows i JOIN kept_receipt_lines k ON i.line_id = k.line_id
    WHERE coalesce(length(i.barcode), 0) <= 100 AND length(i.receipt_id) <= 50
),
item_brand_lines AS (
    SELECT r.receipt_id, r.user_id, r.status, r.purchase_date, r.scanned_date,
           i.item_id, i.barcode, i.final_price, i.quantity_purchased, b.brand_id, b.name
    FROM receipts r JOIN items i ON r.receipt_id = i.receipt_id JOIN brands b ON i.barcode = b.barcode
)
