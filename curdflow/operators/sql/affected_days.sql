-- Days a merge rewrites: source days plus stored days of matched target rows.
WITH s AS (
    SELECT * FROM purchases
    WHERE ds = DATE '2024-01-15'
      AND sale_date >= TIMESTAMPTZ '2024-01-15 00:00:00+00'
      AND sale_date < TIMESTAMPTZ '2024-01-16 00:00:00+00'
),
src AS (
    SELECT s.sale_id, s.user_id, u.user_name, c.cheese_name, c.cheese_type, s.quantity, s.sale_date,
           m.utm_source, m.utm_medium, m.utm_campaign, m.utm_term, m.utm_content,
           c.price * s.quantity AS total_revenue
    FROM s
    JOIN (SELECT * FROM shoppers WHERE ds = DATE '2024-01-15') u ON s.user_id = u.user_id
    JOIN (SELECT * FROM cheeses WHERE ds = DATE '2024-01-15') c ON s.cheese_id = c.cheese_id
    JOIN (SELECT * FROM utms WHERE ds = DATE '2024-01-15') m ON s.utm_id = m.utm_id
)
SELECT DISTINCT sale_day FROM (
    SELECT CAST(timezone('UTC', sale_date) AS DATE) AS sale_day FROM src
    UNION ALL
    SELECT sale_day FROM sales_transformed WHERE sale_id IN (SELECT sale_id FROM src)
)
