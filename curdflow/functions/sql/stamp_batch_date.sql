-- A day's campaign tags with updated_at set to the batch date.
SELECT utm_id, utm_source, utm_medium, utm_campaign, utm_term, utm_content, DATE '2024-01-15' AS updated_at
FROM utms
WHERE ds = DATE '2024-01-15'
