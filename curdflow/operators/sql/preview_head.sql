-- First five of the run date's landed sales in key order, nulls first.
SELECT sale_id, user_id, cheese_id, utm_id, quantity, sale_date
FROM purchases WHERE ds = DATE '2024-01-15'
ORDER BY sale_id NULLS FIRST, user_id NULLS FIRST, cheese_id NULLS FIRST, utm_id NULLS FIRST,
         quantity NULLS FIRST, sale_date NULLS FIRST
LIMIT 5
