SELECT issue_category, count(*) AS count FROM judged GROUP BY issue_category
