SELECT avg(satisfaction_score) AS avg_satisfaction FROM judged
