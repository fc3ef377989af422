SELECT name AS brand_name, strftime(purchase_date, '%Y-%m') AS month,
       CAST(sum(CAST(final_price AS DECIMAL(38,10)) * quantity_purchased) AS DOUBLE) AS total_spend,
       CAST(sum(quantity_purchased) AS BIGINT) AS units
FROM item_brand_lines
GROUP BY 1, 2
