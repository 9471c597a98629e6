WITH known AS (SELECT * FROM current_versions WHERE customer_id IS NOT NULL AND issue_category IS NOT NULL),
followed AS (
  SELECT issue_category, EXISTS (
    SELECT 1 FROM known n WHERE n.customer_id = k.customer_id AND n.issue_category = k.issue_category
      AND n.ticket_id <> k.ticket_id AND n.creation_date > k.resolution_date
      AND n.creation_date <= k.resolution_date + INTERVAL 168 HOUR) AS again
  FROM known k WHERE resolution_date IS NOT NULL
)
SELECT issue_category, count(*) AS resolved_tickets, count(*) FILTER (WHERE again) AS repeat_tickets,
       100.0 * count(*) FILTER (WHERE again) / count(*) AS repeat_rate
FROM followed GROUP BY 1
