SELECT 'receipts_users' AS relationship,
       (SELECT count(*) FROM receipts r WHERE r.user_id IS NOT NULL AND rtrim(r.user_id) <> ''
          AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id)) AS orphan_count
UNION ALL
SELECT 'items_receipts',
       (SELECT count(*) FROM items i WHERE i.receipt_id IS NOT NULL AND rtrim(i.receipt_id) <> ''
          AND NOT EXISTS (SELECT 1 FROM receipts r WHERE r.receipt_id = i.receipt_id))
UNION ALL
SELECT 'items_brands',
       (SELECT count(*) FROM items i WHERE i.barcode IS NOT NULL AND rtrim(i.barcode) <> ''
          AND NOT EXISTS (SELECT 1 FROM brands b WHERE b.barcode = i.barcode))
