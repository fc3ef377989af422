SELECT brand_id, barcode, brand_code, category, category_code, cpg_id, top_brand, name FROM first_brands
