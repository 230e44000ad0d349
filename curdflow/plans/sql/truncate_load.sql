-- Staging after loading 2024-01-14's shoppers, then 2024-01-15's; a rejected day keeps the previous rows.
WITH d1 AS (SELECT * FROM shoppers WHERE ds = DATE '2024-01-14'),
d2 AS (SELECT * FROM shoppers WHERE ds = DATE '2024-01-15'),
ok1 AS (
    SELECT count(*) > 0 AND count_if(user_id IS NULL OR user_name IS NULL OR sign_up_date IS NULL OR updated_at IS NULL) = 0 AS ok
    FROM d1
),
ok2 AS (
    SELECT count(*) > 0 AND count_if(user_id IS NULL OR user_name IS NULL OR sign_up_date IS NULL OR updated_at IS NULL) = 0 AS ok
    FROM d2
)
SELECT user_id, user_name, date_of_birth, sign_up_date, updated_at FROM d2 WHERE (SELECT ok FROM ok2)
UNION ALL
SELECT user_id, user_name, date_of_birth, sign_up_date, updated_at FROM d1
WHERE (SELECT ok FROM ok1) AND NOT (SELECT ok FROM ok2)
