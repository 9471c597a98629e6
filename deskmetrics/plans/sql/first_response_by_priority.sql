WITH first AS (
  SELECT ticket_id, min(occurred_at) AS answered FROM ticket_activity WHERE activity_type = 'Reply' GROUP BY 1
)
SELECT priority, count(*) AS total_tickets, count(answered) AS answered_tickets,
       avg((epoch_us(answered) // 1000000 - epoch_us(creation_date) // 1000000) / 3600) AS avg_first_response_hours
FROM current_versions LEFT JOIN first USING (ticket_id) GROUP BY 1
