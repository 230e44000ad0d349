-- The run date's sales of its own landed batch.
SELECT sale_id, user_id, cheese_id, utm_id, quantity, sale_date
FROM purchases
WHERE ds = DATE '2024-01-15'
  AND sale_date >= TIMESTAMPTZ '2024-01-15 00:00:00+00'
  AND sale_date < TIMESTAMPTZ '2024-01-16 00:00:00+00'
