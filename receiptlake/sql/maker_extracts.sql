, makers AS (SELECT DISTINCT barcode, cpg_id FROM brands WHERE trim(cpg_id) <> '')
SELECT cpg_id, count(*), count(DISTINCT receipt_id), sum(quantity_purchased)::BIGINT, sum(final_price * quantity_purchased)
FROM items JOIN makers USING (barcode)
GROUP BY cpg_id
