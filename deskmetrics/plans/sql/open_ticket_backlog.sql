WITH aged AS (
  SELECT priority,
         (epoch_us((SELECT max(loaded_at) FROM current_versions)) // 1000000 - epoch_us(creation_date) // 1000000) / 3600 AS age,
         CASE priority WHEN 'Critical' THEN 4 WHEN 'High' THEN 8 WHEN 'Medium' THEN 24 WHEN 'Low' THEN 48 END AS target
  FROM current_versions
  WHERE customer_id IS NOT NULL AND (status IS NULL OR status NOT IN ('Resolved', 'Closed'))
)
SELECT priority,
       CASE WHEN age IS NULL THEN NULL WHEN age >= 48 THEN '48h+' WHEN age >= 24 THEN '24-48h'
            WHEN age >= 8 THEN '8-24h' WHEN age >= 4 THEN '4-8h' ELSE '0-4h' END AS age_band,
       count(*) AS open_tickets,
       count(*) FILTER (WHERE age > target) AS past_target
FROM aged GROUP BY 1, 2
