-- The merge source of the run date before projection.
SELECT s.sale_id, s.user_id, s.cheese_id, s.utm_id, s.quantity, s.sale_date,
       u.user_name, c.cheese_name, c.cheese_type, c.price,
       m.utm_source, m.utm_medium, m.utm_campaign, m.utm_term, m.utm_content
FROM (SELECT * FROM purchases WHERE ds = DATE '2024-01-15'
      AND sale_date >= TIMESTAMPTZ '2024-01-15 00:00:00+00'
      AND sale_date < TIMESTAMPTZ '2024-01-16 00:00:00+00') s
JOIN (SELECT * FROM shoppers WHERE ds = DATE '2024-01-15') u ON s.user_id = u.user_id
JOIN (SELECT * FROM cheeses WHERE ds = DATE '2024-01-15') c ON s.cheese_id = c.cheese_id
JOIN (SELECT * FROM utms WHERE ds = DATE '2024-01-15') m ON s.utm_id = m.utm_id
