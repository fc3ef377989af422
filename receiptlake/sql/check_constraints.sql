, normalised AS (
    SELECT 'users' AS table_name, 'user_id' AS key_column, user_id AS key,
           [('user_id', length(user_id), 50), ('state', length(state), 10), ('role', length(role), 20)] AS lens
    FROM first_users
    UNION ALL
    SELECT 'brands', 'brand_id', brand_id,
           [('brand_id', length(brand_id), 50), ('barcode', length(barcode), 100), ('brand_code', length(brand_code), 100),
            ('category', length(category), 100), ('category_code', length(category_code), 100),
            ('cpg_id', length(cpg_id), 50), ('name', length(name), 255)]
    FROM first_brands
    UNION ALL
    SELECT 'receipts', 'receipt_id', receipt_id,
           [('receipt_id', length(receipt_id), 50), ('user_id', length(user_id), 50), ('status', length(status), 50)]
    FROM receipt_rows
    UNION ALL
    SELECT 'items', 'item_id', item_id, [('receipt_id', length(receipt_id), 50), ('barcode', length(barcode), 100)]
    FROM item_rows
),
too_long AS (
    SELECT table_name, l[1] AS column_name, 'too_long' AS rule, count(*) AS violations
    FROM (SELECT table_name, unnest(lens) AS l FROM normalised)
    WHERE l[2] > l[3]
    GROUP BY 1, 2
),
null_keys AS (
    SELECT table_name, key_column AS column_name, 'null_key' AS rule, count(*) AS violations
    FROM normalised WHERE key IS NULL GROUP BY 1, 2
),
dupes AS (
    SELECT table_name, key_column AS column_name, 'duplicate_key' AS rule, sum(n) AS violations
    FROM (SELECT table_name, key_column, key, count(*) AS n FROM normalised WHERE key IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1)
    GROUP BY 1, 2
)
SELECT table_name, column_name, rule, CAST(violations AS BIGINT) AS violations FROM too_long
UNION ALL SELECT table_name, column_name, rule, CAST(violations AS BIGINT) FROM null_keys
UNION ALL SELECT table_name, column_name, rule, CAST(violations AS BIGINT) FROM dupes
