SELECT item_id, line_id, position, receipt_id, barcode, description, item_price, final_price, quantity_purchased
FROM item_rows
