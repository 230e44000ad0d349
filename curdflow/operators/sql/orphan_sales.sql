-- Run-date sales that miss a same-day shopper, product or campaign tag.
WITH s AS (
    SELECT sale_id, user_id, cheese_id, utm_id, quantity, sale_date FROM purchases
    WHERE ds = DATE '2024-01-15'
      AND sale_date >= TIMESTAMPTZ '2024-01-15 00:00:00+00'
      AND sale_date < TIMESTAMPTZ '2024-01-16 00:00:00+00'
),
f AS (
    SELECT s.*,
        s.user_id IS NULL OR s.user_id NOT IN (SELECT user_id FROM shoppers WHERE ds = DATE '2024-01-15' AND user_id IS NOT NULL) AS missing_user,
        s.cheese_id IS NULL OR s.cheese_id NOT IN (SELECT cheese_id FROM cheeses WHERE ds = DATE '2024-01-15' AND cheese_id IS NOT NULL) AS missing_cheese,
        s.utm_id IS NULL OR s.utm_id NOT IN (SELECT utm_id FROM utms WHERE ds = DATE '2024-01-15' AND utm_id IS NOT NULL) AS missing_utm
    FROM s
)
SELECT * FROM f WHERE missing_user OR missing_cheese OR missing_utm
