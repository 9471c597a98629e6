WITH assigned AS (
  SELECT ticket_id, agent_id FROM (
    SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY occurred_at DESC, activity_id DESC, agent_id DESC) AS rn
    FROM ticket_activity WHERE activity_type = 'Assigned' AND agent_id IS NOT NULL AND occurred_at IS NOT NULL
  ) WHERE rn = 1
)
SELECT agent_id,
       (SELECT count(*) FROM assigned a JOIN current_versions c USING (ticket_id) WHERE a.agent_id = g.agent_id) AS assigned_tickets,
       (SELECT count(*) FROM assigned a JOIN current_versions c USING (ticket_id)
        WHERE a.agent_id = g.agent_id AND c.resolution_date IS NULL) AS open_tickets,
       (SELECT count(DISTINCT activity_id) FROM ticket_activity r
        WHERE r.agent_id = g.agent_id AND r.activity_type = 'Reply') AS replies
FROM (SELECT DISTINCT agent_id FROM ticket_activity WHERE agent_id IS NOT NULL) g
