-- A day's landed sales as read back from CSV: the same rows, whole seconds.
SELECT sale_id, user_id, cheese_id, utm_id, quantity, date_trunc('second', sale_date) AS sale_date
FROM purchases WHERE ds = DATE '2024-01-15'
