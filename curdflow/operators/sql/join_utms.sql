-- A landed batch's sales joined to the same day's utms on utm_id.
SELECT s.sale_id, s.user_id, s.cheese_id, s.utm_id, s.quantity, s.sale_date, d.utm_source, d.utm_medium, d.utm_campaign, d.utm_term, d.utm_content
FROM (SELECT * FROM purchases WHERE ds = DATE '2024-01-15') s
JOIN (SELECT * FROM utms WHERE ds = DATE '2024-01-15') d ON s.utm_id = d.utm_id
