, carried AS (
    SELECT DISTINCT i.receipt_id, i.item_id, b.name
    FROM items i JOIN brands b ON i.barcode = b.barcode
    WHERE b.name IS NOT NULL
),
single AS (SELECT name, count(DISTINCT receipt_id) AS n FROM carried GROUP BY name)
SELECT a.name, b.name, count(DISTINCT a.receipt_id), any_value(x.n), any_value(y.n),
       count(DISTINCT a.receipt_id)::DOUBLE * (SELECT count(DISTINCT receipt_id) FROM carried) / (any_value(x.n)::DOUBLE * any_value(y.n))
FROM carried a
JOIN carried b ON a.receipt_id = b.receipt_id AND a.item_id <> b.item_id AND a.name < b.name
JOIN single x ON x.name = a.name
JOIN single y ON y.name = b.name
GROUP BY a.name, b.name
