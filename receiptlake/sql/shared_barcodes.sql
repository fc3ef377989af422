SELECT barcode, count(*) AS brand_count, count(DISTINCT name) AS name_count
FROM brands WHERE barcode IS NOT NULL
GROUP BY barcode HAVING count(*) >= 2
