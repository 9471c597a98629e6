SELECT ticket_id, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM (
  SELECT ticket_id, customer_id, issue_category, priority, status, creation_date, resolution_date,
         satisfaction_score, description, loaded_at, count(*) AS copies
  FROM support_tickets
  GROUP BY ALL
) v
GROUP BY ticket_id HAVING sum(copies) >= 2
