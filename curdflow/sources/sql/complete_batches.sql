-- Landing dates on which all four tables landed rows, typed or as landed lines.
WITH lines AS (
    SELECT regexp_extract(file_path, '([^/]+)\.csv/', 1) AS t,
           TRY_CAST(regexp_extract(file_path, '(^|/)data-([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2) AS DATE) AS ds
    FROM landing_lines WHERE line_no > 1 AND trim(line) <> ''
),
seen AS (
    SELECT t, ds FROM lines WHERE t IN ('users', 'cheeses', 'utms', 'sales')
    UNION SELECT 'users', ds FROM shoppers
    UNION SELECT 'cheeses', ds FROM cheeses
    UNION SELECT 'utms', ds FROM utms
    UNION SELECT 'sales', ds FROM purchases
)
SELECT ds FROM seen WHERE ds IS NOT NULL GROUP BY ds HAVING count(DISTINCT t) = 4
