-- Whether each landed file's first line lists its table's declared columns in order.
WITH f AS (
    SELECT file_path, regexp_extract(file_path, '([^/]+)\.csv/', 1) AS table_name, line_no,
           regexp_replace(line, '^' || chr(65279), '') AS line
    FROM landing_lines
)
SELECT file_path, table_name,
       coalesce(bool_or(line_no = 1 AND line = CASE table_name
           WHEN 'users' THEN 'user_id,user_name,date_of_birth,sign_up_date,updated_at'
           WHEN 'cheeses' THEN 'cheese_id,cheese_name,cheese_type,price,updated_at'
           WHEN 'utms' THEN 'utm_id,utm_source,utm_medium,utm_campaign,utm_term,utm_content,updated_at'
           WHEN 'sales' THEN 'sale_id,user_id,cheese_id,utm_id,quantity,sale_date' END), false) AS header_ok
FROM f GROUP BY file_path, table_name
