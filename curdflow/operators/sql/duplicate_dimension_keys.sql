-- Dimension keys landed two or more times on the run date, with distinct versions.
WITH u AS (
    SELECT user_id AS k, count(*) AS n FROM shoppers WHERE ds = DATE '2024-01-15'
    GROUP BY user_id, user_name, date_of_birth, sign_up_date, updated_at, ds
),
c AS (
    SELECT cheese_id AS k, count(*) AS n FROM cheeses WHERE ds = DATE '2024-01-15'
    GROUP BY cheese_id, cheese_name, cheese_type, price, updated_at, ds
),
m AS (
    SELECT utm_id AS k, count(*) AS n FROM utms WHERE ds = DATE '2024-01-15'
    GROUP BY utm_id, utm_source, utm_medium, utm_campaign, utm_term, utm_content, updated_at, ds
)
SELECT 'shoppers' AS table_name, k AS key_value, sum(n)::BIGINT AS copies, count(*)::BIGINT AS versions FROM u WHERE k IS NOT NULL GROUP BY k HAVING sum(n) >= 2
UNION ALL
SELECT 'cheeses', k, sum(n)::BIGINT, count(*)::BIGINT FROM c WHERE k IS NOT NULL GROUP BY k HAVING sum(n) >= 2
UNION ALL
SELECT 'utms', k, sum(n)::BIGINT, count(*)::BIGINT FROM m WHERE k IS NOT NULL GROUP BY k HAVING sum(n) >= 2
