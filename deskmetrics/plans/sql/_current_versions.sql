SELECT ticket_id, customer_id, issue_category, priority, status, creation_date, resolution_date,
       satisfaction_score, description, loaded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ticket_id
    ORDER BY loaded_at DESC, status ASC NULLS LAST, issue_category ASC NULLS LAST,
             priority ASC NULLS LAST, customer_id ASC NULLS LAST, description ASC NULLS LAST,
             creation_date ASC NULLS LAST, resolution_date ASC NULLS LAST,
             satisfaction_score ASC NULLS LAST) AS rn
  FROM support_tickets
) v WHERE rn = 1
