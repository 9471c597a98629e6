SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY ticket_id ASC NULLS LAST, loaded_at ASC NULLS LAST,
           customer_id ASC NULLS LAST, issue_category ASC NULLS LAST, priority ASC NULLS LAST,
           status ASC NULLS LAST, creation_date ASC NULLS LAST, resolution_date ASC NULLS LAST,
           satisfaction_score ASC NULLS LAST, description ASC NULLS LAST) AS INTEGER) AS position,
         ticket_id, customer_id, issue_category, priority, status, creation_date, resolution_date,
         satisfaction_score, description, loaded_at
  FROM support_tickets
) r WHERE position <= 5
