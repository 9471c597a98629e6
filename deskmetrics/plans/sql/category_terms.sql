WITH known AS (SELECT ticket_id, issue_category, description FROM current_versions
               WHERE issue_category IS NOT NULL AND description IS NOT NULL),
words AS (SELECT DISTINCT ticket_id, issue_category,
                 unnest(regexp_extract_all(lower(description), '[\p{L}\p{M}\p{Nd}]+')) AS word FROM known),
found AS (SELECT issue_category, word, count(*) AS tickets FROM words GROUP BY ALL)
SELECT issue_category, word, tickets,
       (tickets / (SELECT count(*) FROM known k WHERE k.issue_category = f.issue_category))
       / ((sum(tickets) OVER (PARTITION BY word)) / (SELECT count(*) FROM known)) AS lift
FROM found f
