-- UTC calendar day of every sale timestamp.
SELECT sale_id, sale_date, CAST(timezone('UTC', sale_date) AS DATE) AS sale_day
FROM purchases
