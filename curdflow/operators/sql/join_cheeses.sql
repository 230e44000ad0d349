-- A landed batch's sales joined to the same day's cheeses on cheese_id.
SELECT s.sale_id, s.user_id, s.cheese_id, s.utm_id, s.quantity, s.sale_date, d.cheese_name, d.cheese_type, d.price
FROM (SELECT * FROM purchases WHERE ds = DATE '2024-01-15') s
JOIN (SELECT * FROM cheeses WHERE ds = DATE '2024-01-15') d ON s.cheese_id = d.cheese_id
