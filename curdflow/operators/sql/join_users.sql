-- A landed batch's sales joined to the same day's shoppers on user_id.
SELECT s.sale_id, s.user_id, s.cheese_id, s.utm_id, s.quantity, s.sale_date, d.user_name
FROM (SELECT * FROM purchases WHERE ds = DATE '2024-01-15') s
JOIN (SELECT * FROM shoppers WHERE ds = DATE '2024-01-15') d ON s.user_id = d.user_id
