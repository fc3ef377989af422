SELECT receipt_id, count(*) AS item_count
FROM items
WHERE upper(regexp_replace(description, '^\s+|\s+$', '', 'g')) = 'ITEM NOT FOUND'
GROUP BY receipt_id
