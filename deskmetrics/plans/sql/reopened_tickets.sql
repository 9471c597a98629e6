SELECT * FROM (
  SELECT ticket_id,
         min(loaded_at) FILTER (WHERE status IN ('Resolved', 'Closed')) AS first_resolved_at,
         max(loaded_at) FILTER (WHERE status IS NULL OR status NOT IN ('Resolved', 'Closed')) AS last_open_at,
         count(*) AS row_count
  FROM support_tickets GROUP BY ticket_id
) t WHERE last_open_at > first_resolved_at
