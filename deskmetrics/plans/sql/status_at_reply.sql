WITH history AS (
WITH counted AS (
  SELECT *, (ticket_id, customer_id, issue_category, priority, status, creation_date, resolution_date,
             satisfaction_score, description)::VARCHAR AS state
  FROM (SELECT *, row_number() OVER (
          PARTITION BY ticket_id, loaded_at
          ORDER BY status ASC NULLS LAST, issue_category ASC NULLS LAST, priority ASC NULLS LAST,
                   customer_id ASC NULLS LAST, description ASC NULLS LAST, creation_date ASC NULLS LAST,
                   resolution_date ASC NULLS LAST, satisfaction_score ASC NULLS LAST) AS rn
        FROM support_tickets) WHERE rn = 1
),
started AS (
  SELECT * FROM (SELECT *, lag(state) OVER (PARTITION BY ticket_id ORDER BY loaded_at) AS before FROM counted)
  WHERE before IS DISTINCT FROM state
)
SELECT ticket_id, customer_id, issue_category, priority, status, creation_date, resolution_date,
       satisfaction_score, description, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY ticket_id ORDER BY loaded_at) AS valid_to
FROM started
),
replies AS (
  SELECT * FROM ticket_activity WHERE activity_type = 'Reply' AND ticket_id IS NOT NULL AND occurred_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY occurred_at, ticket_id, agent_id NULLS LAST) = 1
)
SELECT activity_id, r.ticket_id, agent_id, occurred_at, priority, status, valid_from AS state_since
FROM replies r LEFT JOIN history h
  ON h.ticket_id = r.ticket_id AND valid_from <= occurred_at AND (valid_to IS NULL OR valid_to > occurred_at)
