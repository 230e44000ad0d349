-- Sale timestamps as UTC text to the second.
SELECT sale_id, sale_date, strftime(timezone('UTC', sale_date), '%Y-%m-%d %H:%M:%S') AS sale_date_text
FROM purchases
