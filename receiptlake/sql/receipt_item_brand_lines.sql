SELECT item_id, brand_id, receipt_id, user_id, status, purchase_date, scanned_date, barcode,
       final_price, quantity_purchased, final_price * quantity_purchased AS line_amount, name
FROM item_brand_lines
