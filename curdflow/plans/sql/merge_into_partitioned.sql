-- The stored table after the run date's merge; unchanged when the merge is ambiguous.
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
),
bad AS (
    SELECT sale_id FROM src GROUP BY sale_id HAVING count(*) >= 2
    INTERSECT SELECT sale_id FROM sales_transformed
),
merged AS (
    SELECT sale_id, user_id, user_name, cheese_name, cheese_type, quantity, sale_date, utm_source, utm_medium,
           utm_campaign, utm_term, utm_content, total_revenue, sale_day
    FROM sales_transformed WHERE sale_id NOT IN (SELECT sale_id FROM src)
    UNION ALL
    SELECT src.*, CAST(timezone('UTC', src.sale_date) AS DATE)
    FROM (SELECT sale_id FROM sales_transformed) t JOIN src ON t.sale_id = src.sale_id
    UNION ALL
    SELECT *, CAST(timezone('UTC', sale_date) AS DATE) FROM src WHERE sale_id NOT IN (SELECT sale_id FROM sales_transformed)
)
SELECT * FROM merged WHERE NOT EXISTS (SELECT 1 FROM bad)
UNION ALL
SELECT sale_id, user_id, user_name, cheese_name, cheese_type, quantity, sale_date, utm_source, utm_medium,
       utm_campaign, utm_term, utm_content, total_revenue, sale_day
FROM sales_transformed WHERE EXISTS (SELECT 1 FROM bad)
