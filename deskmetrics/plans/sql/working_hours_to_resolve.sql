WITH spans AS (
  SELECT ticket_id, priority, least(epoch_us(creation_date), epoch_us(resolution_date)) AS a,
         greatest(epoch_us(creation_date), epoch_us(resolution_date)) AS b,
         CASE WHEN resolution_date < creation_date THEN -1 ELSE 1 END AS direction
  FROM current_versions WHERE creation_date IS NOT NULL AND resolution_date IS NOT NULL
),
days AS (SELECT *, unnest(generate_series(a // 86400000000, b // 86400000000)) AS day FROM spans)
SELECT ticket_id, any_value(priority) AS priority,
       any_value(direction) * sum(CASE WHEN (day + 3) % 7 < 5 THEN
         greatest(0, least(b, day * 86400000000 + 61200000000) - greatest(a, day * 86400000000 + 32400000000))
         ELSE 0 END) / 3600000000 AS working_hours
FROM days GROUP BY ticket_id
