-- Sales that the stored table lacks, or holds otherwise than their latest landed day says.
WITH e AS (
    SELECT s.ds, s.sale_id, s.user_id, u.user_name, c.cheese_name, c.cheese_type, s.quantity, s.sale_date,
           m.utm_source, m.utm_medium, m.utm_campaign, m.utm_term, m.utm_content, c.price * s.quantity AS total_revenue
    FROM purchases s
    JOIN shoppers u ON s.ds = u.ds AND s.user_id = u.user_id
    JOIN cheeses c ON s.ds = c.ds AND s.cheese_id = c.cheese_id
    JOIN utms m ON s.ds = m.ds AND s.utm_id = m.utm_id
    WHERE CAST(s.sale_date AS DATE) = s.ds
),
due AS (SELECT * FROM e WHERE (sale_id, ds) IN (SELECT sale_id, max(ds) FROM e GROUP BY sale_id)),
held AS (SELECT * EXCLUDE (sale_day) FROM sales_transformed WHERE sale_id IN (SELECT sale_id FROM due)),
wrong AS (SELECT DISTINCT sale_id FROM (SELECT * FROM held EXCEPT SELECT * EXCLUDE (ds) FROM due))
SELECT DISTINCT sale_id, ds,
       CASE WHEN sale_id IN (SELECT sale_id FROM wrong) THEN 'stale' ELSE 'missing' END AS status
FROM due
WHERE sale_id IN (SELECT sale_id FROM wrong) OR sale_id NOT IN (SELECT sale_id FROM sales_transformed)
