SELECT ticket_id, loaded_at, 'no_customer' AS rule FROM support_tickets WHERE customer_id IS NULL
UNION ALL
SELECT ticket_id, loaded_at, 'unknown_priority' FROM support_tickets
WHERE priority IS NULL OR priority NOT IN ('Low', 'Medium', 'High', 'Critical')
UNION ALL
SELECT ticket_id, loaded_at, 'unknown_category' FROM support_tickets
WHERE issue_category IS NULL OR issue_category NOT IN ('Login Issues', 'Performance', 'Billing', 'Security',
      'API Integration', 'Database', 'Networking', 'Storage')
UNION ALL
SELECT ticket_id, loaded_at, 'no_creation' FROM support_tickets WHERE creation_date IS NULL
UNION ALL
SELECT ticket_id, loaded_at, 'negative_duration' FROM support_tickets WHERE resolution_date < creation_date
UNION ALL
SELECT ticket_id, loaded_at, 'score_out_of_range' FROM support_tickets
WHERE satisfaction_score IS NOT NULL AND (satisfaction_score < 1 OR satisfaction_score > 5)
UNION ALL
SELECT ticket_id, loaded_at, 'resolved_without_date' FROM support_tickets
WHERE status IN ('Resolved', 'Closed') AND resolution_date IS NULL
UNION ALL
SELECT ticket_id, loaded_at, 'open_with_date' FROM support_tickets
WHERE (status IS NULL OR status NOT IN ('Resolved', 'Closed')) AND resolution_date IS NOT NULL
