, priced AS (
    SELECT receipt_id, split_part(item_id, '-', 2)::INT AS position, barcode, final_price, final_price::DECIMAL(24,10) AS amount
    FROM items WHERE trim(barcode, ' ') <> '' AND final_price > 0
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY barcode ORDER BY amount) AS k, count(*) OVER (PARTITION BY barcode) AS n FROM priced
),
medians AS (
    SELECT barcode, any_value(n) AS n, max(amount) FILTER (k = (n + 1) // 2) + max(amount) FILTER (k = n // 2 + 1) AS twice FROM ranked GROUP BY barcode
)
SELECT receipt_id, position, barcode, final_price, twice::DOUBLE / 2, n
FROM priced JOIN medians USING (barcode)
WHERE amount * 2 >= twice * 10 OR amount * 20 <= twice
