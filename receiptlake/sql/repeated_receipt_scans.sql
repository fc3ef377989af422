, scanned AS (
    SELECT DISTINCT r.receipt_id, r.user_id, r.purchase_date, i.barcode
    FROM receipts r JOIN items i USING (receipt_id)
    WHERE r.user_id IS NOT NULL AND r.purchase_date IS NOT NULL AND trim(i.barcode, ' ') <> ''
),
baskets AS (SELECT receipt_id, user_id, purchase_date, count(*) AS n FROM scanned GROUP BY ALL),
shared AS (
    SELECT a.receipt_id AS a, b.receipt_id AS b, count(*) AS n
    FROM scanned a JOIN scanned b ON a.barcode = b.barcode AND a.receipt_id < b.receipt_id
         AND a.user_id <> b.user_id AND abs(a.purchase_date - b.purchase_date) <= 1
    GROUP BY ALL
)
SELECT s.a, s.b, x.user_id, y.user_id, s.n, s.n / (x.n + y.n - s.n)
FROM shared s JOIN baskets x ON x.receipt_id = s.a JOIN baskets y ON y.receipt_id = s.b
WHERE s.n >= 2 AND 2 * s.n >= x.n + y.n - s.n
