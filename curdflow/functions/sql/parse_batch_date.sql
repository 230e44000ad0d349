-- Run-date texts written three ways; plain year-month-day becomes midnight text.
WITH d AS (SELECT DISTINCT ds FROM purchases WHERE ds IS NOT NULL),
raw AS (
    SELECT DISTINCT raw_date FROM (
        SELECT strftime(ds, '%Y-%m-%d') AS raw_date FROM d
        UNION ALL SELECT printf('%d-%d-%d', year(ds), month(ds), day(ds)) FROM d
        UNION ALL SELECT strftime(ds, '%Y-%m-%d') || ' 00:00:00' FROM d
    )
),
parsed AS (
    SELECT raw_date,
           CASE WHEN regexp_full_match(raw_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN TRY_CAST(printf('%s-%02d-%02d', split_part(raw_date, '-', 1),
                                     CAST(split_part(raw_date, '-', 2) AS INTEGER),
                                     CAST(split_part(raw_date, '-', 3) AS INTEGER)) AS DATE)
           END AS day
    FROM raw
)
SELECT raw_date,
       CASE WHEN day IS NOT NULL THEN strftime(day, '%Y-%m-%d') || ' 00:00:00' ELSE raw_date END AS parsed
FROM parsed
