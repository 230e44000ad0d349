-- sale_ids repeated in the run date's source, with distinct versions and presence in the target.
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
per_row AS (
    SELECT sale_id, count(*) AS n FROM src
    GROUP BY sale_id, user_id, user_name, cheese_name, cheese_type, quantity, sale_date,
             utm_source, utm_medium, utm_campaign, utm_term, utm_content, total_revenue
),
per_key AS (SELECT sale_id, sum(n)::BIGINT AS copies, count(*)::BIGINT AS versions FROM per_row GROUP BY sale_id)
SELECT sale_id, copies, versions, sale_id IN (SELECT sale_id FROM sales_transformed) AS in_target
FROM per_key WHERE copies >= 2
