-- Swiss when the name is among the names landed with type Swiss, else Other.
WITH swiss AS (SELECT DISTINCT cheese_name FROM cheeses WHERE cheese_type = 'Swiss')
SELECT c.cheese_id, c.cheese_name,
       CASE WHEN c.cheese_name IN (SELECT cheese_name FROM swiss) THEN 'Swiss' ELSE 'Other' END AS label
FROM cheeses c
